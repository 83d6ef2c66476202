"""Run batch inference over small prompts on the executors with a user-supplied language model."""

from __future__ import annotations

import subprocess
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from skillsift.operators.staging import stage

# Maps a prompt to the reply text. Must be picklable, and may raise to trigger a task retry.
LanguageModel = Callable[[str], str]

MAX_CONCURRENT_REQUESTS = 8
REQUEST_TIMEOUT_SECONDS = 600


def command_model(
    command: Sequence[str], timeout: float = REQUEST_TIMEOUT_SECONDS
) -> LanguageModel:
    """Wrap an executor-side command that reads a prompt from stdin and replies on stdout."""

    def run_command(prompt: str) -> str:
        result = subprocess.run(
            command,
            input=prompt,
            capture_output=True,
            encoding="utf-8",
            timeout=timeout,
            check=True,
        )
        return result.stdout

    return run_command


def query_model(
    requests: DataFrame,
    model: LanguageModel,
    concurrency: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Replace `prompt` with the model's `reply_text`, staged so replies are never recomputed."""

    @pandas_udf("string")
    def generate_replies(prompts: pd.Series) -> pd.Series:
        return prompts.map(model)

    replies = requests.repartition(concurrency).withColumn(
        "reply_text", generate_replies.asNondeterministic()("prompt")
    )
    return stage(replies.drop("prompt"))
