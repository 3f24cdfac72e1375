"""Small test corpora. All texts are synthetic, including the toxic and low-quality samples."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.runtime import create_local_dataframe

SYLLABLES = {
    "north": "ka ro mi tu sel van dor pi lu eg".split(),
    "south": "ña qué zo bri ú fa jo cé xi go".split(),
    "east": "да ко ми ру ше ля бо зи ту ве".split(),
}
WORDS = {
    lang: list(map("".join, product(syllables, repeat=3)))
    for lang, syllables in SYLLABLES.items()
}


def words(seed: int, n_words: int, language: str = "north") -> list[str]:
    return random.Random(seed).choices(WORDS[language], k=n_words)


def generate_text(seed: int, n_words: int = 60, language: str = "north") -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    separators = ([" "] * 9 + [". "]) * 2 + [" "] * 9 + [".\n"]
    parts = (
        word + separators[i % 30]
        for i, word in enumerate(words(seed, n_words, language))
    )
    return "".join(parts).rstrip(". \n").capitalize() + "."


VERY_LONG_TEXT = generate_text(1, 120_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "12 + 34 = 46",
    "trailing  ",
    "  It's  ÉTÉ\N{NO-BREAK SPACE} \N{EM SPACE} in 東京 😀!\r\n\n \x1c x\x85 ",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}ΟΔΟΣ İ\n \n",
    "<|endoftext|> \x00 <|startoftext|>",
    "x" * 70_000,
    "again " * 3000,
    VERY_LONG_TEXT,
]
# Covers null and extreme ids, duplicate rows, and two texts that share an id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(2)),
    (None, None),
    (-(2**63), generate_text(3)),
    (2**63 - 1, generate_text(4)),
    *[(50, generate_text(5))] * 3,
    (51, generate_text(6)),
    (51, generate_text(7)),
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score predicted spans lang_pred label weight kept n_words clean_text key doc seed item_id words
    contaminated n_shingles component_id sketch node root value salt count chosen length offset ids
    piece start rank bucket origin content original payload turns chat""".split()


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    new_cols = [
        name for name in (*CONFLICTING_COLUMN_NAMES, "a.b c") if name not in df.columns
    ]
    return df.withColumns({name: lit("theirs") for name in new_cols})
