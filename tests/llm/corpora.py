"""Small test corpora. All words, languages and sources are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.cross_check import get_data_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "sk rd vin thor gel ung bjø ulf hav ste".split(),
    "south": "la mi co ción ra bo ez ña que to".split(),
    "east": "ша ко ви ст жи на ль до ру ме".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "12 345.6 -- !!",
    "It's we'LL  they'd   end \n start\u00a0nb \u2003em \u3000wide\x85next\x1cfield  ",
    "naïve İSTANBUL ΣΊΣΥΦΟΣ 東京タワー \U0001f3b5\U0001f3b5 e\u0301 ٣٤",
    "nul\x00byte <|endoftext|> \ufeffmark",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key count size id other group class digest shingles words label score origin lot block weight epoch quota "
    "n_tokens findings kind start end bytes copies spans segments text_hash copy list part rows place _salt"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from tuples, or from plain texts using their index as `doc_id`."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        }
    )


def exported(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_data_folder(scale)}/{table}.parquet").to_pylist()


def uses_python_udf(df: DataFrame, capsys) -> bool:
    df.explain()
    plan = capsys.readouterr().out
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
