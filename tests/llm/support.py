"""Small test corpora and reference implementations used to verify the operators. All texts are synthetic."""

import re

from tidegauge.operators.reshape import local_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "one",
    "İSTANBUL ǅ ß \x00 😀 a b",
    "long " * 60_000 + "end",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """cell rate gone repeated chosen text_hash original component tile bucket segment term positions page site
    hashes lines kept payload content sha1 vector id event digest part call kind key fold""".split()


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def random_text(rng, n_words, vocab_size=50_000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def create_df(spark, rows, schema, partitions=3):
    """Create a DataFrame from tuples with the given number of partitions."""
    empty_df = local_table(spark, [], schema)
    return local_table(
        spark, [dict(zip(empty_df.columns, row)) for row in rows], schema
    ).repartition(partitions)


def documents(spark, texts):
    return create_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        ),
    )


def assert_columns_preserved(df):
    assert set(
        df.select(*(f"`{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])).first()
    ) == {"mine"}
