"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Names of the operators' temporary columns, plus one that Spark parses as a nested field.
CONFLICTING_COLUMNS = (
    "key",
    "part",
    "node",
    "shard",
    "first",
    "size",
    "values",
    "row",
    "given",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("aébcdofghi"[int(digit)] for digit in str(n)) + "x" for n in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents(seed: int = 1) -> list[Document]:
    """Build a shuffled corpus of duplicates, near-duplicates, boilerplate, repetition and edge cases."""
    rng = random.Random(seed)
    original = generate_text(rng, 300)
    boilerplate = generate_text(rng, 70)
    long_text = generate_text(rng, 30_000)
    texts = [
        *(generate_text(rng, rng.randrange(1, 200)) for _ in range(40)),
        *[original] * 3,
        *(apply_random_edits(rng, original, rng.randrange(1, 4)) for _ in range(90)),
        *(
            f"{generate_text(rng, 30)}\n{boilerplate}\n{generate_text(rng, 30)}"
            for _ in range(80)
        ),
        long_text,
        apply_random_edits(rng, long_text[20_000:60_000], 5),
        original.upper(),
        original.replace(" ", " \t\r\n\v\f "),
        "la " * 500,
        "z" * 700,
        "\N{NO-BREAK SPACE}Ä \x00 İ \x1c 日本語 \N{GUITAR}",
        *(None, None, "", " \n ", "one", "One two"),
    ]
    rng.shuffle(texts)
    duplicate_text = generate_text(rng, 80)
    duplicate_id_rows = [
        (900, duplicate_text),
        (900, duplicate_text),
        (900, generate_text(rng, 20)),
    ]
    return [
        *enumerate(texts, -5),
        *duplicate_id_rows,
        (None, original),
        (None, generate_text(rng, 50)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def conflicting_columns_preserved(result: pa.Table) -> bool:
    return all(
        set(result[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMNS
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    column_data = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*column_data.values()))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def compute_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
