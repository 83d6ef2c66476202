"""Mine request templates by masking identifiers, and label each template with its task.

Paths, numbers and code identifiers are detected by regex. Any other word is an identifier if few
sessions use it, or if it mostly occurs in contexts (left and right neighbours) that otherwise hold
such rare words. This detects a name even in a request that is repeated a thousand times. The
remaining words form the template.

Action and object words are then learned from templates that match a grammatical pattern, such as
"rotate the old keys", and applied to all templates. All counts are DataFrame aggregations over the
full set of requests and run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    element_at,
    explode,
    find_in_set,
    get,
    inline,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from skillsift.analysis.activity import opening_intents
from skillsift.functions.text import STOP_WORDS, non_empty, word_set
from skillsift.learning.evaluation import EvaluationResult, log_scores
from skillsift.operators.similarity import assign_set_ids
from skillsift.operators.staging import allow_skew_join, stage
from skillsift.sources.remote_files import distribute_rows

SLOT_PLACEHOLDER = "<*>"

# A word is rare if it occurs in only one session, or in at most this share of the sessions.
RARE_SHARE = 0.001

# Up to this share, a word also counts as rare if it occurs in very few distinct contexts.
_HABIT_SHARE = 0.01
_MIN_DISTINCT_CONTEXTS = 5

# English determiners, and additional stop words missing from `STOP_WORDS`.
_DETERMINERS = (
    "a all an any each every its my our some the their these this those your".split()
)
_SHORT_STOP_WORDS = """
    across against around as at be by do he i if in is it let's me near no of on or per so to up us
    via we within
""".split()
_ALL_STOP_WORDS = sorted({*STOP_WORDS, *_DETERMINERS, *_SHORT_STOP_WORDS})

# Japanese uses kanji and katakana for word stems, and hiragana for particles and inflections.
_JAPANESE_STEM_CLASS = r"[\p{IsHan}\p{IsKatakana}ー]"
# Any other letter or digit. ASCII is listed first so it skips the slow Unicode script check.
_LETTER_CLASS = rf"[a-zA-Z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_JAPANESE_STEM_CLASS[1:-1]}\p{{IsHiragana}}]]]"
_COMPOUND_PATTERN = (
    rf"(?:~?\.{{0,2}}/)?{_LETTER_CLASS}++(?:[-_./\\:@'’]++{_LETTER_CLASS}++)*+(?:\(\))?"
)
_TOKEN_AND_WHITESPACE_PATTERN = rf"(?s)(<\*>|{_COMPOUND_PATTERN}|{_JAPANESE_STEM_CLASS}++|\p{{IsHiragana}}++|.)(\s*+)"
_IDENTIFIER_PATTERN = r"<\*>|\p{N}|[_/\\@.:]\p{L}|\p{Ll}\p{Lu}|\(\)"

_CONTENT_WORD_PATTERN = rf"(?<!{_LETTER_CLASS}|[-'’])(?!(?:{'|'.join(_ALL_STOP_WORDS)})(?!{_LETTER_CLASS}|-)){_COMPOUND_PATTERN}"
_VERB_PHRASE_PATTERN = rf"({_CONTENT_WORD_PATTERN})\s+(?:{'|'.join(_DETERMINERS)})(?:\s+<\*>)?((?:\s+{_CONTENT_WORD_PATTERN}){{0,6}})"
_JAPANESE_VERB_PATTERN = rf"(?<!{_JAPANESE_STEM_CLASS}){_JAPANESE_STEM_CLASS}{{2,}}+(?=して|した|しま|する|をお願)"
_JAPANESE_OBJECT_PATTERN = (
    rf"(?<!{_JAPANESE_STEM_CLASS}){_JAPANESE_STEM_CLASS}{{2,}}+(?=が|を(?!お願))"
)


def mine_templates(intents: DataFrame, rare_share: float = RARE_SHARE) -> DataFrame:
    """Return (intent_text, template, slots, task) for each distinct intent text.

    `template` replaces each identifier with `SLOT_PLACEHOLDER`; substituting `slots` restores the
    text. `task` is a lowercase 'action-object' label, or null.
    """
    intents = intents.select("session_id", "intent_text").dropna(subset="intent_text")
    texts = intents.select("intent_text").distinct()
    texts = assign_set_ids(
        distribute_rows(texts).withColumn("forms", _normalize_tokens("intent_text"))
    )
    # Token arrays are expensive to shuffle, so only the slot positions are joined to the texts.
    slot_positions = (
        texts.select("id", posexplode("forms").alias("at", "word"))
        .where((col("word") == SLOT_PLACEHOLDER) | _may_be_name(col("word")))
        .join(
            _build_template_vocabulary(intents, texts, rare_share), "word", "left_anti"
        )
        .groupBy("id")
        .agg(collect_list("at").alias("slots_at"))
    )

    def is_slot(token: Column) -> Column:
        return coalesce(array_contains("slots_at", token["at"]), lit(False))

    tokens = transform(
        arrays_zip(*tokenize_with_whitespace("intent_text")),
        lambda token, i: token.withField("at", i),
    )
    masked_tokens = transform(
        "tokens",
        lambda t: concat(
            when(is_slot(t), SLOT_PLACEHOLDER).otherwise(t["token"]), t["gap"]
        ),
    )
    masked_texts = stage(
        texts.join(slot_positions, "id", "left")
        .withColumn("tokens", tokens)
        .select(
            "intent_text",
            array_join(masked_tokens, "").alias("template"),
            F.filter("tokens", is_slot)["token"].alias("slots"),
        )
    )
    tasks = allow_skew_join(_extract_tasks(masked_texts.select("template").distinct()))
    return stage(
        masked_texts.join(tasks, "template").select(*masked_texts.columns, "task")
    )


def assign_request_templates(
    user_intents: DataFrame, skill_usages: DataFrame
) -> EvaluationResult:
    """Return each request with its template, slots, task and the template's session count.

    The score is the share of opening intents whose task matches the name of a skill used in the
    session, among those containing both words of such a name. Skills are used only for evaluation.
    """
    templates = mine_templates(user_intents)
    requests = stage(
        user_intents.join(templates, "intent_text").select(
            "session_id", "turn_index", "template", "slots", "task"
        )
    )
    session_counts = requests.groupBy("template").agg(
        count_distinct("session_id").alias("template_sessions")
    )
    short_name = substring_index("skill_name", ".", -1)
    mentions_skill_name = (array_size(split(short_name, "-")) == 2) & (
        array_size(array_except(split(short_name, "-"), word_set("intent_text"))) == 0
    )
    agreement = (
        opening_intents(user_intents)
        .join(skill_usages, "session_id")
        .where(mentions_skill_name)
        .join(templates, "intent_text")
        .groupBy("session_id")
        .agg(F.max(col("task").eqNullSafe(short_name).cast("int")).alias("agrees"))
        .agg(avg("agrees").alias("task_agreement"), F.count("*").alias("openings"))
    )
    requests_with_counts = requests.join(allow_skew_join(session_counts), "template")
    scores = log_scores("request templates", agreement.first().asDict())
    return EvaluationResult(
        requests_with_counts.select(*requests.columns, "template_sessions"), scores
    )


def tokenize_with_whitespace(text: Column | str) -> tuple[Column, Column]:
    """Split text into parallel arrays: `token` and `gap`, the whitespace after each token."""
    tokens, whitespace = (
        regexp_extract_all(text, lit(_TOKEN_AND_WHITESPACE_PATTERN), group)
        for group in (1, 2)
    )
    return tokens.alias("token"), whitespace.alias("gap")


def extract_content_words(template: Column | str) -> Column:
    """Return a template's distinct lowercase words in order, excluding stop words."""
    return array_distinct(
        F.filter(tokenize_with_whitespace(lower(template))[0], _is_content_word)
    )


def _normalize_tokens(text: Column | str) -> Column:
    """Return lowercase tokens, replacing identifier-like ones with `SLOT_PLACEHOLDER`."""

    def normalize(token: Column) -> Column:
        return when(token.rlike(_IDENTIFIER_PATTERN), SLOT_PLACEHOLDER).otherwise(
            lower(token)
        )

    return transform(tokenize_with_whitespace(text)[0], normalize)


def _may_be_name(form: Column) -> Column:
    return form.rlike(r"^\p{L}") & (
        find_in_set(form, lit(",".join(_ALL_STOP_WORDS))) == 0
    )


def _is_content_word(form: Column) -> Column:
    return _may_be_name(form) & form.rlike(r"^\P{IsHiragana}.")


def _extract_word_contexts(df: DataFrame) -> DataFrame:
    """Return (id, at, word, left, right, opener) for each word in `forms`, excluding stop words.

    `opener` is the token before `left`.
    """
    contexts = arrays_zip(
        col("forms").alias("word"),
        array_prepend("forms", "").alias("left"),
        array_append(F.slice("forms", 2, array_size("forms")), "").alias("right"),
    )
    exploded = df.select("id", "forms", posexplode(contexts).alias("at", "around"))
    opener = get("forms", col("at") - 2).alias("opener")
    return exploded.select("id", "at", "around.*", opener).where(
        _may_be_name(col("word"))
    )


def _build_template_vocabulary(
    intents: DataFrame, texts: DataFrame, rare_share: float
) -> DataFrame:
    """Return the words that are neither rare nor mostly found in the contexts of rare words."""
    distinct_sessions = count_distinct("session_id")
    count = col("count")
    context_counts = stage(
        _extract_word_contexts(texts).groupBy("left", "right", "word").count()
    )
    total_sessions = intents.agg(distinct_sessions).first()[0]
    session_count = col("sessions")
    has_varied_contexts = (col("places") >= _MIN_DISTINCT_CONTEXTS) | (
        col("places") > log2(session_count)
    )
    candidate_names = array_join(
        F.filter(array_distinct("forms"), _may_be_name), " "
    ).alias("names")
    common_words = stage(
        intents.join(texts.select("intent_text", candidate_names), "intent_text")
        .select("session_id", explode(split("names", " ")).alias("word"))
        .groupBy("session_id")
        .agg(collect_set("word").alias("words"))
        .select("session_id", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("session_id").alias("sessions"))
        .where(session_count > max(1, rare_share * total_sessions))
        .join(context_counts.groupBy("word").agg(F.count("*").alias("places")), "word")
        .where(has_varied_contexts | (session_count > _HABIT_SHARE * total_sessions))
        .select("word", col("word").alias("common"))
    )
    context_counts = context_counts.join(common_words, "word", "left")
    rare_ratio = zeroifnull(F.sum(when(col("common").isNull(), count))) / F.sum(count)
    context_rare_ratios = context_counts.groupBy("left", "right").agg(
        rare_ratio.alias("rare_part")
    )
    return stage(
        context_counts.dropna(subset="common")
        .join(allow_skew_join(context_rare_ratios), ["left", "right"])
        .groupBy("word")
        .agg((2 * F.sum(count * col("rare_part")) <= F.sum(count)).alias("is_wording"))
        .where("is_wording")
    )


def _infer_word_roles(templates: DataFrame) -> DataFrame:
    """Return (word, is_action, is_object) for words with at least one of the two roles.

    An action is the request's first verb in at least half of its occurrences as a verb or before
    the first verb. An object ends that verb's noun phrase in at least half of its occurrences there.
    """
    text = lower("template")

    def extract_first(pattern: str, group: int) -> Column:
        return non_empty(regexp_extract(text, pattern, group))

    def label_occurrences(words: Column, role_word: Column, as_verb: bool) -> Column:
        def label_occurrence(word: Column) -> Column:
            has_role = (word == role_word).cast("int").alias("has_role")
            return struct(word.alias("word"), lit(as_verb).alias("as_verb"), has_role)

        return transform(words, label_occurrence)

    def is_majority_role(condition: Column) -> Column:
        return zeroifnull(avg(when(condition, col("has_role")))) >= 0.5

    verbs = concat(
        regexp_extract_all(text, lit(_VERB_PHRASE_PATTERN), 1),
        regexp_extract_all(text, lit(_JAPANESE_VERB_PATTERN), 0),
    )
    noun_phrase = coalesce(
        extract_first(_VERB_PHRASE_PATTERN, 2),
        extract_first(_JAPANESE_OBJECT_PATTERN, 0),
        lit(""),
    )
    prefix = regexp_extract(text, f"(?s)^(.*?){_VERB_PHRASE_PATTERN}", 1)
    verb_occurrences = label_occurrences(
        concat("verbs", extract_content_words(prefix)), get("verbs", 0), True
    )
    noun_occurrences = label_occurrences(col("nouns"), element_at("nouns", -1), False)
    as_verb = col("as_verb")
    return stage(
        templates.withColumns(
            {"verbs": verbs, "nouns": extract_content_words(noun_phrase)}
        )
        .select(inline(concat(verb_occurrences, noun_occurrences)))
        .groupBy("word")
        .agg(
            is_majority_role(as_verb).alias("is_action"),
            is_majority_role(~as_verb).alias("is_object"),
        )
        .where(col("is_action") | col("is_object"))
    )


def _extract_tasks(templates: DataFrame) -> DataFrame:
    """Return (template, task), pairing the first action with the next object, else an earlier one.

    If no action is known, use the word directly before the object, provided it has no determiner.
    """
    templates = assign_set_ids(
        distribute_rows(templates).withColumn("forms", _normalize_tokens("template"))
    )
    previous_token = col("left")
    opener = col("opener")
    starts_phrase = ~coalesce(
        opener.isin(_DETERMINERS) | _is_content_word(opener), lit(False)
    )
    fallback_verb = when(
        col("is_object") & _is_content_word(previous_token) & starts_phrase,
        previous_token,
    ).alias("lead")
    roles = (
        _extract_word_contexts(templates)
        .join(_infer_word_roles(templates), "word")
        .groupBy("id")
        .agg(
            collect_list(
                struct("at", "word", "is_action", "is_object", fallback_verb)
            ).alias("roles")
        )
        .withColumn("roles", sort_array("roles"))
    )
    action, target = col("action"), col("target")
    objects = F.filter(
        "roles", lambda r: r["is_object"] & ~r["at"].eqNullSafe(action["at"])
    )
    objects_after_action = F.filter(objects, lambda role: role["at"] > action["at"])
    verb = coalesce(action["word"], target["lead"])
    return (
        templates.join(roles, "id", "left")
        .withColumn("action", get(F.filter("roles", lambda role: role["is_action"]), 0))
        .withColumn("target", get(concat(objects_after_action, objects), 0))
        .select("template", concat(verb, lit("-"), target["word"]).alias("task"))
    )
