"""Finding companies and people by their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.functions.text import comparable_name
from grantlake.session import ensure_checkpoint_dir


def _letter_bits(name: str) -> list[Column]:
    """The letters of a name as 128 bits in two numbers; a second "a" has another bit than the first.

    Each insertion, deletion or replacement sets at most one bit more and one less.
    """
    letters = f"array_sort(split({name}, ''))"
    places = f"transform({letters}, (c, i) -> pmod(xxhash64(c, i - array_position({letters}, c)), 128))"
    return [
        F.expr(f"aggregate(filter({places}, x -> x div 64 = {half}), 0L, (bits, x) -> bits | shiftleft(1L, int(x % 64)))").alias(f"bits_{half}")
        for half in (0, 1)
    ]


def company_name_matches(companies: DataFrame) -> DataFrame:
    """Pairs of companies whose names are at least 85% alike, but for case and punctuation.

    similarity is 1 - edit distance / length of the longer name.  A name of
    length L can so differ in at most k = 3 L / 20 places.  Cut into k + 1
    segments, one of them must stand unchanged in the other name, with at most
    one difference for each segment before it and after it: names meet on such
    segments.  The join tests them, first by their letters, of which each
    difference changes one, then by their distance, so only real matches leave
    it.  No pair is missed.
    """
    ensure_checkpoint_dir(companies.sparkSession)
    named = companies.select("company_id", F.col("name"), comparable_name("name").alias("key")).filter("key <> ''").checkpoint()
    keys = named.select("key").distinct().select("key", F.length("key").alias("length"), *_letter_bits("key")).checkpoint()
    segments = "transform(sequence(0, most), i -> struct(i AS i, i * length div (most + 1) AS start, (i + 1) * length div (most + 1) AS stop))"
    longer = (
        keys.withColumn("most", F.expr("3 * length div 20"))
        .select("key", "length", "most", "bits_0", "bits_1", F.inline(F.expr(segments)))
        .select(F.col("key").alias("long"), "length", "most", F.col("bits_0").alias("long_0"), F.col("bits_1").alias("long_1"), "i", F.expr("substring(key, int(start + 1), int(stop - start))").alias("piece"))
    )
    # Each shorter name looks for the segments of every length that it can match.
    shorter = (
        keys.select(F.col("key").alias("short"), "bits_0", "bits_1", F.col("length").alias("own"), F.explode(F.expr("sequence(length, int(20 * length div 17))")).alias("length"))
        .withColumn("most", F.expr("3 * length div 20"))
        .select("short", "bits_0", "bits_1", "own", "length", "most", F.inline(F.expr(segments)))
        .withColumn("at", F.explode(F.expr(
            "sequence(start - (most + length - own) div 2, start + (most - length + own) div 2)")))
        .filter("at >= 0 AND at + stop - start <= own")
        .filter("abs(at - start) <= i AND abs(at - start + length - own) <= most - i")
        .select("short", "bits_0", "bits_1", "own", "length", "i", F.expr("substring(short, int(at + 1), int(stop - start))").alias("piece"))
    )
    either = (F.col("own") < F.col("length")) | (F.col("short") < F.col("long"))
    letters = F.expr(
        "bit_count(bits_0 & ~long_0) + bit_count(bits_1 & ~long_1) <= most"
        " AND bit_count(long_0 & ~bits_0) + bit_count(long_1 & ~bits_1) <= most"
    )
    close = F.expr("levenshtein(short, long, int(most)) >= 0")
    # A fixed number of partitions: the rows are small, but testing their pairs is most of the work.
    parts = int(companies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segment = ["length", "i", "piece"]
    alike = (
        shorter.repartition(parts, *segment).join(longer.repartition(parts, *segment), segment)
        .filter(either & letters & close)
        .select("short", "long", (1 - F.levenshtein("short", "long") / F.col("length")).alias("similarity")).distinct()
    )
    same = keys.select(F.col("key").alias("short"), F.col("key").alias("long"), F.lit(1.0).alias("similarity"))
    a = named.select(F.col("company_id").alias("id_1"), F.col("name").alias("name_1"), F.col("key").alias("short"))
    b = named.select(F.col("company_id").alias("id_2"), F.col("name").alias("name_2"), F.col("key").alias("long"))
    pairs = alike.unionByName(same).join(a, "short").join(b, "long").filter(
        (F.col("short") != F.col("long")) | (F.col("id_1") < F.col("id_2"))
    )
    first = F.col("id_1") < F.col("id_2")
    pick = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return pairs.select(
        pick("id_1", "id_2").alias("company_a"), pick("id_2", "id_1").alias("company_b"),
        pick("name_1", "name_2").alias("name_a"), pick("name_2", "name_1").alias("name_b"), "similarity",
    )


def recover_lost_links(inventor_mentions: DataFrame, assignee_mentions: DataFrame, patents: DataFrame) -> DataFrame:
    """The ids that mentions without one probably had, found by their printed names.

    ``candidates`` is the number of ids that mentions with the same name
    carry; only a single one is taken as ``found_id``.
    """
    blank = lambda c: F.coalesce(c, F.lit(""))
    inventors = inventor_mentions.select(
        F.lit("inventor").alias("kind"), "patent_id", F.col("inventor_sequence").alias("sequence"), F.col("inventor_id").alias("id"),
        comparable_name(F.concat(blank("raw_inventor_name_first"), F.lit(" "), blank("raw_inventor_name_last"))).alias("name"),
    )
    companies = assignee_mentions.select(
        F.lit("company").alias("kind"), "patent_id", F.col("assignee_sequence").alias("sequence"), F.col("assignee_id").alias("id"),
        comparable_name(blank("raw_assignee_organization")).alias("name"),
    )
    mentions = inventors.unionByName(companies)
    ensure_checkpoint_dir(patents.sparkSession)
    lost = mentions.filter(F.col("id").isNull()).drop("id").join(patents.select("patent_id"), "patent_id", "left_semi").distinct()
    known = mentions.filter(F.col("id").isNotNull() & (F.col("name") != "")).groupBy("kind", "name").agg(
        F.countDistinct("id").alias("n"), F.min("id").alias("id")
    ).checkpoint()  # a join splits the mentions of a common name only if the other side is a plain table
    return lost.join(known, ["kind", "name"], "left").select(
        "kind", "patent_id", "sequence", "name", F.coalesce("n", F.lit(0)).alias("candidates"),
        F.when(F.col("n") == 1, F.col("id")).alias("found_id"),
    )
