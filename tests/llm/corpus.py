"""Small synthetic corpora with edge-case rows."""

import base64
import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from holdshort.llm.queries import RANKS, TOKENIZER
from holdshort.llm.tokenizing import resolve_tokenizer_path

DOCS = "doc_id long, text string"
SCHEMAS = {
    "documents": f"{DOCS}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
SYLLABLES = "th an er in on re ed nd ha at en es ou ti".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "Two words",
    "it's  they'll\n\nwe'VE 'd '' x'",
    "  leading and trailing  ",
    "no  break  　 wide\u0085 next\x1c \x1f sep",
    "déjà vu à Köln, straße 東京 😀😀 é ",
    "<|endoftext|> is only text, a\0b",
    "3.14 + 2,718 = ###$$$ 007",
    "a" * 5_001,
    "ab" * 700 + "." * 999,
]


def make_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 3))))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(("", "", "", "", "", "", ",", ".")) for word in words
    )


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case, typical and very long texts with non-sequential IDs, plus a duplicate row and a null-ID row."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(seed, 17 * seed) for seed in range(1, 30)),
        make_prose(0, 40_000),
    ]
    rows = [((index * 37) % 101 - 20, text) for index, text in enumerate(texts)]
    return [*rows, rows[20], (None, "nobody's text")]


def with_colliding_columns(df, *names: str):
    """Add columns whose names are likely to collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet and return the directory path. Omitted columns are null and omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    """Return the token IDs from encoding the whole text in a single tokenizer call."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def load_token_ranks(name: str = RANKS) -> dict[bytes, int]:
    lines = resolve_tokenizer_path(name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
