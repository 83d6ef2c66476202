"""Generate small input tables with a high proportion of edge cases.

All transcripts, requests and replies are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random
from typing import Any

from tests.support import AS_OF, CUTOFF, call, raw

ABSENT = object()
TICK = timedelta(microseconds=1)

MACHINES = ["m1", "m1-b", "M_2", "mé", "processed"]
PROJECTS = [
    None,
    "",
    "/",
    "my_app",
    "/a/my_app",
    "/b/my_app",
    "/a/my-app",
    "/a/MY_APP",
    "/a/my/app",
    "/a/my_app/",
    "C:\\src\\x",
    "/c/C:\\src\\x",
    "/a/10%",
    "/a/10/0",
    "/a/Éa",
    "/a/éa",
    "/a/😀",
    "/a/\uffee",
    *(f"/many/p{number}" for number in range(14)),
]
SKILL_PATHS = [
    "global/deploy/SKILL.md",
    "global/deploy.md",
    "global/SKILL.md",
    "global/.md",
    "README.md",
    "global/skill-manager/SKILL.md",
    "global/a/b/SKILL.md",
    "global/py.lint/SKILL.md",
    "global/x/skill.md",
    "global/idle.md",
    "Global/y/SKILL.md",
    "namespaces/SKILL.md",
    "namespaces/py/SKILL.md",
    "namespaces/py/py/SKILL.md",
    "namespaces/py/lint/SKILL.md",
    "namespaces/py/a/b/SKILL.md",
    "namespaces/py/a.b/SKILL.md",
    "namespaces/py.a/b/SKILL.md",
    "namespaces/py/notes.md",
    "namespaces/web/lint/SKILL.md",
    "namespaces/web/deploy/SKILL.md",
    'namespaces/日"本/語/SKILL.md',
    *(f"namespaces/bulk/s{number}/SKILL.md" for number in range(12)),
]
SKILL_NAMES = [
    "deploy",
    "Deploy",
    "/deploy",
    "skill-manager",
    "py",
    "lint",
    "py.lint",
    "py.a.b",
    "web.lint",
    "web.deploy",
    "bulk.s1",
    "bulk.s2",
    "bulk.s3",
    "s4",
    "local",
    "",
]
NAMESPACES = ["py", "py", "py.a", "web", "Web", " web", "nope", "", "/", None]
TOOLS = [
    "Bash",
    "Edit",
    "Read",
    "bash",
    "Skill",
    "検索",
    *(f"t{number}" for number in range(8)),
]
WORDS = "fix the build test Deploy now café 42 lint ΑΒΓ 修正 log slow page user cache".split()
HEADERS = [
    "---\nname: a\ndescription: b\n---\n",
    '---\r\nname:\t"q" \r\ndescription: ""\r\n---\r\n',
    '---\rname: "\rdescription:x\r---',
    "---\nname: open\n",
    "---\n---\nname: late\n---\n",
    " ---\n",
    "---\nname:\nname: second\ndescription: d\n---\n",
    "--- \nname: a\n---\n",
    "---",
    "",
]
TIMESTAMPS = [
    "2025-07-02T10:00:00.123Z",
    "2025-07-02T12:00:00+09:00",
    "2025-06-20T23:30:00-0700",
    "2025-07-03T00:00Z",
    "2025-06-08T03:00:00Z",
    "2025-02-30T00:00:00Z",
    "2025-07-02T10:00:00",
    "2025-07-02",
    "Invalid Date",
    "",
    None,
    ABSENT,
]
NON_ENTRY_LINES = [
    b"",
    b" \t\r",
    b'{"type":"user"',
    b"{}{}",
    b'{"type":"user"} x',
    b"{},{}",
    b"{}],[",
    b"{'a':1}",
]
FATAL_LINES = [
    b"null",
    b"5",
    b'"text"',
    b"[]",
    b'{"type":"user","cwd":"\xff"}',
    b"\xed\xa0\x80",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table.

    The only guarantees are unique keys and non-null required columns.
    """
    return _Builder(seed).tables()


class _Builder(Random):
    def tables(self) -> dict[str, list[tuple]]:
        return self.logs() | self.store() | self.library() | self.tracker()

    def usually(
        self, common_values: list, rare_values: list, rare_rate: float = 0.01
    ) -> Any:
        return self.choice(rare_values if self.random() < rare_rate else common_values)

    def sentence(self, max_words: int = 6) -> str:
        words = self.choices(WORDS, k=self.randint(1, max_words))
        return self.choice([" ", ", ", "\n", "_"]).join(words) + self.choice(
            ["", "!", " 😀"]
        )

    def request(self) -> str | None:
        edge_cases = [
            None,
            "",
            "?!?!?!?!?!?!",
            "No, wait",
            "nothing",
            "   ten chars!   ",
            "\televen char",
            "ログを修正してください、お願いします",
        ]
        return self.usually([self.sentence()], edge_cases, 0.15)

    def moment(self, base_time: datetime, days: int) -> datetime:
        offset = timedelta(
            days=self.randint(-days, days), hours=self.choice([0, 0, 7, 21])
        )
        return base_time + offset + self.choice([-1, 0, 0, 1]) * TICK

    @staticmethod
    def present(**fields: Any) -> dict[str, Any]:
        return {key: value for key, value in fields.items() if value is not ABSENT}

    def block(self, entry_type: Any) -> Any:
        texts = [
            self.sentence(),
            self.sentence(),
            "<ide_x>",
            " \u3000<system>",
            "<System>",
            "\x1c \xa0",
            "",
            ABSENT,
            "\t" + "😀" * 299 + " tail",
            "x" * 250,
        ]
        arguments = [
            {"skill": self.usually([*SKILL_NAMES[:7], "", 7, None], [[], {}])},
            {},
            ABSENT,
        ]
        text = self.present(type="text", text=self.usually(texts, [None, 5, ["a"]]))
        tool_use = self.present(
            type="tool_use",
            id=self.choice(["c1", "c2", "c3", 1, ABSENT]),
            name=self.usually(
                ["Bash", "Bash", "Edit", "Read", "Skill", "", 3, None, ABSENT], [[], {}]
            ),
            input=self.usually(arguments, [None, "x", []], 0.05),
        )
        tool_result = self.present(
            type="tool_result",
            tool_use_id=self.choice(["c1", "c2", 1]),
            is_error=self.choice([True, False, None, ABSENT]),
        )
        rare_blocks = [
            text,
            tool_use,
            tool_result,
            tool_result,
            1,
            None,
            "text",
            [text],
            {},
        ]
        return self.usually(
            [tool_use if entry_type == "assistant" else text], rare_blocks, 0.25
        )

    def entry(self, session_ids: list) -> bytes:
        entry_types = ["user", "user", "assistant", "assistant", "ai-title"]
        entry_type = self.usually(entry_types, ["User", 1, ABSENT], 0.1)
        blocks = [self.block(entry_type) for _ in range(self.randint(0, 3))]
        content = self.usually(
            [blocks] * 9 + [json.dumps(blocks), {"type": "text"}, ABSENT],
            [None, 1, True],
        )
        message = self.present(
            content=content, title=self.choice([ABSENT, "", "題" * 210, 4])
        )
        entry = self.present(
            type=entry_type,
            sessionId=self.usually(session_ids, ["", 12, None, ABSENT], 0.3),
            cwd=self.usually(PROJECTS[:8], ["", ABSENT, 1], 0.5),
            entrypoint=self.choice(["cli", "sdk", "", "", None, ABSENT, ABSENT]),
            gitBranch=self.choice(["main", "dev", "", "", None, ABSENT, ABSENT]),
            timestamp=self.usually(TIMESTAMPS, [1751500000000, {}]),
            message=self.usually([message], ["plain", None, [message], ABSENT], 0.1),
        )
        line = json.dumps(entry, ensure_ascii=self.random() < 0.5)
        if entry and self.random() < 0.1:
            line = '{"type":"system","cwd":[],"message.content":[],' + line[1:]
        return (
            self.choice(["", "", "\u2003 "]) + line + self.choice(["", "", "\r"])
        ).encode()

    def logs(self) -> dict[str, list[tuple]]:
        files: dict[tuple[str, str], list[bytes]] = {}
        for number in range(220):
            ids = [
                f"s{self.randint(380, 480)}"
                for _ in range(self.choice([1, 1, 1, 1, 2]))
            ]
            lines = [
                self.usually(
                    [self.usually([self.entry(ids)], NON_ENTRY_LINES, 0.1)], FATAL_LINES
                )
                for _ in range(self.choice([0, 1, 2, 6, 12, 20]))
            ]
            if files and self.random() < 0.3:
                existing_lines = self.choice(list(files.values()))
                lines = (
                    existing_lines[: self.choice([3, 8, 99])]
                    + lines[: self.choice([0, 0, 2])]
                )
            machine = self.choice(MACHINES)
            timestamp = f"2025{self.choice(['07', '02', '13'])}{number % 31 + 1:02d}_{number % 26:02d}0000"
            common_names = [f"{machine}_{timestamp}.jsonl", f"{number % 9}.jsonl"]
            rare_names = [
                f"processed/{number % 9}.jsonl",
                f"old/{number}.jsonl",
                f"{number}.JSONL",
                f"x_{timestamp}.jsonl",
            ]
            files[machine, self.usually(common_names, rare_names, 0.2)] = lines
        for name in ("routine1", "routine2"):
            calls = [
                call(tool, sessionId=name) for tool in self.choices(TOOLS[:2], k=12)
            ]
            files["m1", f"{name}.jsonl"] = list(map(raw, calls))
        return {
            "log_files": [
                (*key, self.moment(AS_OF + timedelta(days=7), 8))
                for key in list(files)[3:]
            ],
            "log_lines": [
                (*key, number * stride, raw(line))
                for key, lines in files.items()
                for stride in [self.choice([1, 1, 3, 20_000])]
                for number, line in enumerate(lines, 1)
            ],
        }

    def store(self) -> dict[str, list[tuple]]:
        sessions = []
        for number in range(400):
            rare_starts = [
                None,
                CUTOFF,
                CUTOFF + TICK,
                AS_OF - timedelta(days=90),
                AS_OF.replace(year=1969),
                AS_OF.replace(year=2099),
            ]
            start = self.usually(
                [self.moment(CUTOFF + timedelta(days=10), 20)], rare_starts, 0.1
            )
            end = self.choice([None, self.moment(AS_OF, 20)])
            turns = self.choice([-1, 0, 3, 4, 4, 5, 9, 10, 2000])
            imported_at = self.moment(
                AS_OF - timedelta(days=self.choice([10, 10, 10, 95])), 15
            )
            metadata = (
                self.choice(MACHINES),
                self.choice(PROJECTS),
                self.choice(["cli", None]),
                None,
            )
            sessions.append(
                (
                    f"s{number}",
                    *metadata,
                    self.request(),
                    start,
                    end,
                    turns,
                    "m/f",
                    imported_at,
                )
            )
        ids_with_orphans = [f"s{number}" for number in range(420)]

        def sample_child_keys(keys: list, counts: list[int]) -> list[tuple]:
            return [
                (id_, key)
                for id_ in ids_with_orphans
                for key in self.sample(keys, self.choice(counts))
            ]

        cooccurring_keys = [
            (f"s{number}", name)
            for number in range(0, 40, 4)
            for name in ("left", "right")
        ]
        skill_keys = (
            sample_child_keys(SKILL_NAMES, [0, 0, 0, 0, 1, 2, 5]) + cooccurring_keys
        )
        turns = sample_child_keys([0, 1, 2, 3, 4, 7], [0, 1, 2, 4])
        return {
            "agent_sessions": sessions,
            "skill_usages": [(*key, self.randint(0, 3)) for key in skill_keys],
            "tool_usages": [
                (*key, self.randint(0, 4))
                for key in sample_child_keys(TOOLS, [0, 1, 1, 2, 6])
            ],
            "user_intents": [
                (*key, self.request(), self.choice([None, AS_OF])) for key in turns
            ],
        }

    def library(self) -> dict[str, list[tuple]]:
        project_keys = [
            (machine, project) for machine in MACHINES for project in PROJECTS[:8]
        ]
        folders = [path.removesuffix("/SKILL.md") for path in SKILL_PATHS[:22]] + [
            "",
            "x/skill-library/global/deploy",
        ]

        def choose_link_target(name: str) -> str | None:
            folder = self.choice(
                [self.choice(folders), f"global/{name}", f"namespaces/{name}"]
            )
            return self.usually(
                [f"/h/skill-library/{folder}"], [None, "/elsewhere"], 0.3
            )

        valid_link = ("m1", None, "deploy", "/h/skill-library/global/deploy")
        installed_skills = [
            (*project_key, name, choose_link_target(name))
            for project_key in project_keys[8:]
            for name in self.sample(SKILL_NAMES, 8)
        ]
        return {
            "skill_files": [
                (
                    path,
                    self.choice(HEADERS) + self.choice(["", self.sentence()]),
                    self.moment(CUTOFF, 30),
                )
                for path in SKILL_PATHS
            ],
            "project_checkouts": [
                (
                    *project_key,
                    self.usually(
                        [self.choices(NAMESPACES, k=self.randint(0, 4))], [None], 0.1
                    ),
                )
                for project_key in project_keys[:30]
                if project_key[1] is not None
            ],
            "installed_skills": [*installed_skills, valid_link],
        }

    def proposal(self) -> Any:
        proposal = self.present(
            type=self.usually(
                ["new_skill", "improvement", "split", "merge", "deprecate"],
                ["Merge", None, 1],
                0.1,
            ),
            priority=self.usually(["high", "medium", "low"], ["HIGH", ABSENT], 0.1),
            title=self.usually(
                [self.sentence(4), "fix", "fix "], ["", "%s %d", None, 3, ABSENT], 0.2
            ),
            description=self.choice(["why\n100%", "", None, ["x"], ABSENT]),
            target_skill=self.choice([*SKILL_NAMES, "idle", None, 1, ABSENT]),
            namespace=self.choice(["py", "", ABSENT]),
            evidence=self.choice(["seen", ABSENT]),
            suggested_content=self.choice([*HEADERS, "```\ncode\n```", None]),
        )
        return self.usually([proposal], [None, 1, "x", [proposal]], 0.05)

    def reply_text(self) -> str | None:
        proposals = self.usually(
            [[self.proposal() for _ in range(self.randint(0, 5))]],
            [None, {}, ABSENT],
            0.1,
        )
        payload = self.present(
            summary=self.choice(["short", "", 5, ABSENT]), proposals=proposals
        )
        text = json.dumps(payload, indent=self.choice([None, 1]))
        common_replies = [
            text,
            f"\u3000{text}\n",
            f"Here:\n```json \n{text}\n```\nDone.",
            f"```\n\n{text}\n```",
        ]
        rare_replies = [
            None,
            "",
            text[:-1],
            f"{text} ok",
            f"[{text}]",
            f"```python\n{text}\n```",
            f"```\nfirst\n```\n```json\n{text}\n```",
            '{"summary":"a","summary":"b"}',
        ]
        return self.usually(common_replies, rare_replies, 0.2)

    def tracker(self) -> dict[str, list[tuple]]:
        urls = [
            "git@host:o/a.git",
            "https://host/o/a",
            "https://host/o/b.git",
            "https://host/o/a/",
            "o/a",
            "",
        ]
        labels = [
            "advisor",
            "advisor",
            "Advisor",
            "new_skill",
            "split",
            "high",
            "low",
            None,
        ]
        items = [
            (
                number,
                self.choice(["o/a", "o/b"]),
                self.choice(["issue", "issue", "pr", "note"]),
                self.choice(["open", "open", "closed", "closed", "locked"]),
                self.choice(["[Advisor] ", "[Advisor] ", "", "[advisor] "])
                + self.choice([self.sentence(4)] * 5 + ["fix", "", "!"]),
                self.usually([self.choices(labels, k=self.randint(0, 5))], [None], 0.1),
                self.moment(CUTOFF, 3),
                self.choice([None, self.moment(CUTOFF, 3), self.moment(AS_OF, 3)]),
                self.choice([None, "accepted", "declined"]),
            )
            for number in range(200)
        ]
        modes = [None, "true", "TRUE", " true", "true\n", "false"]
        return {
            "tracker_items": items + items[:30],
            "model_replies": [
                (
                    number,
                    self.choice(urls),
                    self.choice(modes),
                    self.moment(AS_OF + timedelta(days=7), 8),
                    self.reply_text(),
                )
                for number in range(150)
            ],
        }
