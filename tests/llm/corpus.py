"""Small test corpora. All text in this module is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from platewatch.sources.tables import table_path

# Names that the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_key text_hash words counts point cohort origin count distance kept KEPT_TEXT "
    "size node root "
    "shingle chunk start length ids label score site spans secrets n_words _salt odd.name"
).split()
_SYLLABLES = "ba ren to mi sul an or the ke ding lo fa ur is no pe".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def words(
    num_words: int, seed: object, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    num_words: int, seed: object, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate `num_words` words of text, with 9 words per sentence and 45 per line."""
    parts = []
    for i, word in enumerate(words(num_words, seed, syllables)):
        separator = ".\n" if i % 45 == 44 else ". " if i % 9 == 8 else " "
        parts.append((word if i % 9 else word.capitalize()) + separator)
    return "".join(parts).rstrip()


def make_edge_case_documents() -> list[Doc]:
    """Return documents with nulls, empty, non-ASCII and very long text, and duplicate IDs and rows."""
    return [
        Doc(9001, None),
        Doc(9002, ""),
        Doc(9003, " \t\n\x0b\x0c\r "),
        Doc(9004, "one"),
        Doc(9005, "12 + 34 ..."),
        Doc(9006, "  ÉTÉ été İK ΟΔΟΣ 漢字😀 a b c\x1cd\x00e\x85f <|endoftext|> é\r\n"),
        Doc(9007, generate_text(60_000, "very long")),
        Doc(9008, "x" * 30_000),
        Doc(9009, generate_text(70, "no origin"), None, None),
        Doc(9010, generate_text(80, "repeated row")),
        Doc(9010, generate_text(80, "repeated row")),
        Doc(9011, generate_text(60, "shared id")),
        Doc(9011, generate_text(65, "same id, other text")),
        Doc(None, generate_text(75, "no id")),
        Doc(None, None, None, None),
        Doc(-(2**63), generate_text(50, "least id")),
        Doc(2**63 - 1, generate_text(55, "greatest id")),
    ]


def load_documents(data_dir: str) -> list[Doc]:
    return [Doc(*row) for row in load_rows(data_dir, "documents", *Doc._fields)]


def load_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, name))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def make_arrow_table(rows: Sequence[Sequence], **column_types: str) -> pa.Table:
    """Build an Arrow table with the given columns, plus extra ones to expose name collisions."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return pa.table(
        columns | {name: pa.repeat("extra", len(rows)) for name in CONFLICTING_COLUMNS}
    )


def make_documents_table(docs: Sequence[Doc]) -> pa.Table:
    rows = [(*doc, None if doc.text is None else len(doc.text)) for doc in docs]
    return make_arrow_table(
        rows,
        doc_id="int64",
        text="string",
        lang="string",
        source="string",
        n_chars="int64",
    )


def documents(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(docs)).coalesce(3)


def write_data_dir(
    output_dir: Path, docs: Sequence[Doc] = (), **tables: pa.Table
) -> str:
    """Write `documents` and any additional tables as three Parquet files each."""
    for name, table in {"documents": make_documents_table(docs), **tables}.items():
        path = Path(table_path(str(output_dir), name))
        path.mkdir(parents=True)
        for part in range(3):
            row_indices = pa.array(range(part, len(table), 3), pa.int64())
            pq.write_table(table.take(row_indices), path / f"part-{part}.parquet")
    return str(output_dir)


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_rows = Counter(map(tuple, actual.collect()))
    expected_rows = Counter(map(tuple, expected))
    extra = str(list(actual_rows - expected_rows))[:600]
    missing = str(list(expected_rows - actual_rows))[:600]
    assert (extra, missing) == ("[]", "[]")
