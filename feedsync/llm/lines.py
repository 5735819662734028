"""Delete runs of lines that stood earlier in the corpus, with DataFrame functions alone.

Winnowing: every window of three lines picks the smallest of their hashes as its
fingerprint, so any repeated run of three lines or more shares one with its first copy.
Fingerprints found in more than one place mark the candidates. These are extended both ways
to the whole windows around them, and a window that stood earlier, in a document with a
smaller id or further up in the same one, goes. One or two lines that hold 300 characters or
more than 50 words are windows of their own. Three lines that hold fewer than 20 characters,
such as blank lines or closing brackets, are no passage and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm.tables import prepare_session, read_table, stored

RUN = 3
LEAST_CHARS = 20
LONG_PASSAGE = 300
MANY_WORDS = 50
# Words are parted by any white space, also that outside ASCII.
WORD = r"(?U)\S+"

KEY = ["doc_id", "text_key"]


def _windows(texts: DataFrame) -> DataFrame:
    """Start, length, hash and fingerprint (with its line) of every window."""
    counted = texts.select(
        *KEY,
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", lambda line: F.length(line)).alias("chars"),
        F.transform("lines", lambda line: F.regexp_count(line, F.lit(WORD))).alias("words"),
    )

    def is_long(start: str, size: int) -> str:
        chars, words = (" + ".join(f"{of}[{start} + {k}]" for k in range(size)) for of in ("chars", "words"))
        return f"({chars} >= {LONG_PASSAGE} OR {words} > {MANY_WORDS})"

    def windows(size: int, chosen: str) -> str:
        own = f"slice(hashes, i + 1, {size})"
        return f"""transform(
            filter(sequence(0, size(hashes) - 1), i -> i + {size} <= size(hashes) AND {chosen}),
            i -> named_struct('start', i, 'size', {size}, 'hash', xxhash64({own}), 'least', array_min({own}),
                'at', i + array_position({own}, array_min({own})) - 1))"""

    # A window whose lines all lie in shorter windows needs no entry: where it repeats, so do they.
    single = windows(1, is_long("i", 1))
    double = windows(2, f"{is_long('i', 2)} AND NOT ({is_long('i', 1)} AND {is_long('i + 1', 1)})")
    enough = " + ".join(f"chars[i + {k}]" for k in range(RUN)) + f" >= {LEAST_CHARS}"
    run = windows(RUN, f"{enough} AND NOT ({is_long('i', 2)} AND {is_long('i + 1', 2)})")
    return counted.select(*KEY, F.explode(F.expr(f"concat({single}, {double}, {run})")).alias("w")).select(*KEY, "w.*")


def _more_than_one(columns: list[str]):
    """Whether a group's rows differ in any of the columns."""
    differs = F.lit(False)
    for name in columns:
        differs = differs | (F.min(name) < F.max(name))
    return differs


def _unused(name: str, taken: list[str]) -> str:
    while name in taken:
        name += "_"
    return name


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from ``text``, plus ``n_lines`` and ``n_removed``.

    All rows and columns stay; if a column has one of the new names already, the new one gets a
    ``_`` at its end. Null texts stay null and have no lines; a text that repeats others
    throughout ends up empty. Rows without an id are neither changed nor compared. Rows equal in
    id and text count as one place, so neither loses lines to the other. The first copy of a run
    stays whole: within a document, a repeat counts only behind it.
    """
    prepare_session(docs.sparkSession)
    # Packed up, the caller's columns can't be taken for those made here.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    keyed = docs.select(row.alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    lines = F.split("text", "\n")
    compared = keyed.where("doc_id IS NOT NULL AND text IS NOT NULL").select(*KEY, lines.alias("lines"))
    windows = stored(_windows(compared), "lines")

    places = windows.groupBy("least").agg(_more_than_one([*KEY, "at"]).alias("shared"))
    shared = stored(places.where("shared").select("least"), "lines")
    candidates = windows.join(shared, "least").select(*KEY, "start", "size", "hash")

    place = F.struct(*KEY, "start")
    first = candidates.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = stored(first.where("first < last").select("hash", "first"), "lines")
    same_text = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    behind = ~same_text | (F.col("start") >= F.col("first.start") + F.col("size"))
    later = candidates.join(first, "hash").where((place > F.col("first")) & behind)
    gone = later.select(*KEY, F.explode(F.expr("sequence(start, start + size - 1)")).alias("line"))
    gone = gone.groupBy(*KEY).agg(F.collect_set("line").alias("gone"))

    # Texts are split again here, so that they needn't be shuffled twice over.
    joined = keyed.join(gone, KEY, "left").withColumn("lines", lines)
    left = F.expr("array_except(sequence(0, size(lines) - 1), gone)")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept)
    own = [text if c == "text" else F.col("row").getField(c) for c in docs.columns]
    return joined.select(
        *[column.alias(c) for column, c in zip(own, docs.columns)],
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias(_unused("n_lines", docs.columns)),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias(_unused("n_removed", docs.columns)),
    )


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without repeated runs of lines, and how many lines went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)
