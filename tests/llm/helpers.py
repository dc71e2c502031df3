"""Small document tables made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

BASE = " ".join(f"word{i}" for i in range(60))
LONG = " ".join(f"term{i % 977}" for i in range(20_000))

#: Null, empty and blank texts, repeats, ties, odd characters and one long text.
TEXTS = [None, "", " \t\n", BASE, BASE, BASE.upper(), BASE + " end", BASE.replace("word30 ", ""), "short text", "short  text\n",
         "Ein Satz für alle.\nÄ É 日本 😀", "a shared line of some length\nfirst", "A SHARED line of some length  \nsecond",
         "third\n a shared line of some length", "12 34 !!", LONG]


def documents(spark: SparkSession, texts=TEXTS) -> DataFrame:
    """Documents with ids from 0 on and further columns whose names the operators might use themselves."""
    rows = [(i, t, "en", "x", 1, "k", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n string, pos int, key string, component_id long")
