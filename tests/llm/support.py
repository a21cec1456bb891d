"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playtally.llm.tables import SCHEMAS
from playtally.llm.tokenizer import default_tokenizer_path
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two\u00a0joined WORDS",
    "İK \u212a É é 😀 漢字 \u2003 \x00 \x85 end  ",
    "a\r\na\r\n\n \na\r\n",
    "it's  <|endoftext|> they'll\n\n\n go",
    "12 34.5 -- !!",
]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "KEPT n_words score labels size taken target host path rule verdict fingerprint spans language "
    "record key document doc origin position piece row first start length offset bucket _rank a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 120, letters: str = "etaoinshrdlu") -> str:
    """Generate random words of four to seven letters, twelve per line."""
    rng = random.Random(seed)
    tokens = ("".join(rng.choices(letters, k=rng.randint(4, 7))) for _ in range(words))
    return "".join(
        word + (" " if i % 12 else ".\n") for i, word in enumerate(tokens, 1)
    ).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``doc_id, text`` rows with optional ``lang, source``."""
    return make_df(
        spark, SCHEMAS["documents"], [(*row, None, None, None)[:5] for row in rows]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def stored(df: DataFrame, folder, table_name: str = "documents") -> str:
    """Write a DataFrame as a Parquet table in ``folder`` and return the folder path."""
    pq.write_table(df.toArrow(), folder / f"{table_name}.parquet")
    return str(folder)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_single_native_scan(df: DataFrame) -> None:
    assert not re.search(
        r"^\(\d+\) \w*(Exchange|Join|Python|Arrow|Pandas)", get_query_plan(df), re.M
    )


def reference_token_ids(texts: Iterable[str | None]) -> list[list[int]]:
    """Encode each full text with the tokenizers library and append the end-of-text token id."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def reference_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum non-null id in each row's connected component. Edges use row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in nodes} - {None}, default=None)
        for nodes in components
    ]
