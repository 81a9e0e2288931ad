"""Fixtures that provide test corpus directories."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    Document,
    make_edge_case_documents,
    generate_text,
)

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write each table as three Parquet files, with extra columns to expose name collisions."""
    for name, columns in _SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = [dict(zip(columns, row)) for row in tables.get(name, [])[part::3]]
            table = pa.Table.from_pylist(rows, pa.schema(columns))
            for extra_col in CONFLICTING_COLUMNS:
                table = table.append_column(
                    extra_col.strip("`"), pa.repeat("extra", len(rows))
                )
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def _add_lang_and_source(index: int, document: Document) -> tuple:
    return (
        *document,
        ("en", "de", None)[index % 3],
        ("web", "web", "web", "", None)[index % 5],
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    documents = make_edge_case_documents()
    labels = [
        (row[0], (1, 1, 0, None)[n % 4], n % 7 == 0) for n, row in enumerate(documents)
    ]
    benchmark = [
        *(
            (9, generate_text(2, 70).upper()),
            (10, generate_text(1, 14)),
            (10, generate_text(40, 30)),
            (10, generate_text(1, 14)),
        ),
        *(
            (11, "Two, words!"),
            (12, None),
            (13, "..."),
            (None, generate_text(41, 12)),
            (14, "xy " * 25),
        ),
        (15, "no document has this"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            _add_lang_and_source(*indexed_doc) for indexed_doc in enumerate(documents)
        ],
        labels=[
            (doc_id, quality, None if quality is None else int(toxic))
            for doc_id, quality, toxic in labels
        ],
        benchmark=benchmark,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["odd_corpus", "empty_corpus", "sample_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
