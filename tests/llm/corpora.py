"""Small test corpora. All texts are synthetic, including the toxic and malformed ones."""

from __future__ import annotations

import random
import re
import string

import pyarrow.parquet as pq

Document = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ner sto vu ra té ßu qui The zed".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "group",
    "score",
    "spans",
    "block",
    "start",
    "`a.b`",
)


def spaced_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def sliding_windows(values, size: int) -> list[tuple]:
    return list(zip(*(values[offset:] for offset in range(size))))


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build duplicates, near-duplicates, shared passages, periodic texts and other edge cases."""
    base_text = generate_text(1, 160)
    passage = generate_text(2, 70)
    texts = [
        *(
            None,
            "",
            " \t\n",
            None,
            "",
            "one",
            "ONE",
            "two words",
            "a\x00b c d   🙂 #|<>",
        ),
        *(generate_text(seed, 5 * seed) for seed in range(3, 25)),
        *(
            base_text,
            base_text,
            base_text.upper(),
            base_text.replace(" ", "\n \x0b"),
            base_text[:200],
            base_text[300:499],
        ),
        *(apply_random_edits(base_text, seed, seed % 9) for seed in range(80)),
        *(
            f"{generate_text(n, n % 40)} {passage} {generate_text(-n - 999, 20)}"
            for n in range(100, 180)
        ),
        *(
            "a" * 199,
            "b" * 200,
            "c" * 201,
            "é" * 150,
            "xy " * 700,
            "xy " * 60,
            "z" * 70_000,
        ),
        "\n".join(
            [
                generate_text(30, 45),
                "",
                " ",
                generate_text(31, 9),
                generate_text(30, 45),
                " ",
                "end\r",
                "end",
            ]
        ),
        generate_text(32, 40_000),
        f"{generate_text(32, 40_000)[-90_000:]} tail",
    ]
    ids = random.Random(0).sample(range(-20, 1000), len(texts))
    duplicate_text = generate_text(40, 90)
    shared_text = generate_text(41, 90)
    return [
        *zip(ids, texts),
        *[(2000, duplicate_text)] * 70,
        *(
            (2001, shared_text),
            (2001, generate_text(42, 90)),
            (2**62, shared_text),
            (2002, None),
            (2002, None),
        ),
        *(
            (None, base_text),
            (None, generate_text(43, 80)),
            (None, generate_text(43, 80)),
            (None, None),
        ),
    ]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
