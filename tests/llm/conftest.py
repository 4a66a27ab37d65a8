"""Small documents, made up for the tests, with the odd rows of real tables."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, score string"


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["the", "river", "Über", "stone", "été", "light", "x1,", "over.", "Ångström", "don't", "42", "señor"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts += [t.replace(" ", "\n", 3) for t in texts[:10]] + [texts[0]] * 25 + [texts[1] + " end"]
    texts += ["", " ", "\t\n", "a  b", "日本語 テキスト　です", "x" * 5000, "word " * 3000, "…!?", "<|endoftext|> hi"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None) for i, t in enumerate(texts)]
    rows += [(None, "no id", None, "s1"), (None, "no id", None, "s1"), (500, None, None, None), (501, None, None, "é"),
             (502, "twice", "en", "s2"), (502, "twice", "en", "s2"), (502, "same id, other text", "en", "s2")]
    return [(*row, len(row[1] or ""), None, "clash") for row in rows]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")
