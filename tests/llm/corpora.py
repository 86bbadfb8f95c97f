"""Test documents and helpers. All texts, including the corrupted ones, are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendgauge.llm.queries import TOKENIZER_FILE
from lendgauge.llm.tokenizing import resolve_vocabulary_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    digest row lines dropped words hit_words parts fingerprint is_first component_id count kept
    peers n_words shard slot document ids start length item_id block key _salt _range _place a.b
""".split()
SYLLABLES = {
    "en": "the an er ing th wh ly ed st on ou ea".split(),
    "de": "sch ung ein keit ber zu ach ä ü ß ge en".split(),
    "fr": "eau é è ç oi ment le que aux ier on en".split(),
}


def generate_text(seed, num_words=60, lang="en", line_words=12):
    """Generate lines of synthetic words. Texts from different seeds have no lines in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_doc(doc_id, text, lang="en", source="web"):
    return dict(
        zip(
            DOCUMENT_SCHEMA.names,
            (doc_id, text, lang, source, len(text or "")),
            strict=True,
        )
    )


EDGE_CASE_DOCS = [
    make_doc(900, None),
    make_doc(901, ""),
    make_doc(902, " \t\r\n\x0b\x0c \n"),
    make_doc(903, "One"),
    make_doc(
        904, "ÉCOLE İ \N{KELVIN SIGN} x y\x85z\x1c 𝔘😀 商事\x00 it's  <|endoftext|> 12"
    ),
    make_doc(905, generate_text("long", 30_000)),
    make_doc(906, "x" * 20_000),
    make_doc(907, generate_text("unlabelled"), None, None),
    *[make_doc(908, generate_text("repeated"))] * 3,
    make_doc(909, generate_text("one id")),
    make_doc(909, generate_text("two texts")),
    make_doc(None, generate_text("no id")),
    dict.fromkeys(DOCUMENT_SCHEMA.names),
    make_doc(-(2**63), generate_text("lowest")),
    make_doc(2**63 - 2, generate_text("highest")),
]


def table(spark, rows, schema=DOCUMENT_SCHEMA, num_partitions=3):
    """Create a repartitioned DataFrame from ``rows``, with extra columns to test name collisions."""
    df = spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return df.repartition(num_partitions).withColumns(extra_columns)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_token_ids(texts, end_id, tokenizer_file=TOKENIZER_FILE):
    """Encode each full text directly with the tokenizer and append ``end_id``."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def to_sorted_tuples(rows):
    """Convert rows to a sorted list of tuples for order-insensitive comparison."""
    return sorted(map(tuple, rows), key=repr)
