"""Communities, name matches, class sets, emerging terms and period counts against plain versions."""

import random
from collections import Counter
from itertools import combinations
from math import log

import pytest
from pyspark.sql import functions as F

from grantlake import jobs
from grantlake.operators import bursts, careers, classes, names, networks, periods
from tests.conftest import raw_dir

LINKS = "patent_id string, inventor_id string"


def quality(links, group):
    """Share of links inside the groups beyond what chance would give."""
    total = sum(w for *_, w in links)
    inside, degree = Counter(), Counter()
    for a, b, w in links:
        degree[group[a]] += w
        degree[group[b]] += w
        inside[group[a]] += w * (group[a] == group[b])
    return sum(inside[g] / total - (degree[g] / (2 * total)) ** 2 for g in degree)


def test_communities_find_planted_groups(spark):
    rng = random.Random(5)
    planted = {f"i{i:03}": i // 12 for i in range(120)}
    people = sorted(planted)
    teams = []
    for n in range(900):
        lead = rng.choice(people)
        near = [p for p in people if planted[p] == planted[lead]] if rng.random() < 0.9 else people[:96]
        teams += [(f"p{n}", p) for p in {lead, *rng.sample(near, 2)}]
    teams += [("alone", "x1"), ("pair", "y1"), ("pair", "y2")]
    pi = spark.createDataFrame(teams, LINKS)
    got = {r.inventor_id: r.community for r in networks.inventor_communities(pi).collect()}
    links = [tuple(r) for r in networks.shared_patents(pi).collect()]
    assert set(got) == {p for a, b, _ in links for p in (a, b)} and "x1" not in got
    assert got["y1"] == got["y2"] == "y1" and list(got.values()).count("y1") == 2
    assert all(c == min(p for p in got if got[p] == c) for c in set(got.values()))
    assert quality(links, got) >= 0.95 * quality(links, planted | {"y1": -1, "y2": -1})


def test_no_shared_patents_no_communities(spark):
    assert networks.inventor_communities(spark.createDataFrame([("p", "a"), ("q", "b")], LINKS)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_matches_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    made = ["Acme Widgets Ltd.", "ACME widgets, Ltd", "Société Générale d'Énergie", "Societe Generale d'Energie", "Ab", "AB!", "Ac", "...", "日本電気株式会社"]
    for _ in range(60):
        name = list(" ".join(rng.sample(["north", "west", "energy", "materials", "photonics", "ag", "group"], 3)))
        made.append("".join(name))
        for _ in range(rng.randrange(7)):
            at = rng.randrange(len(name))
            name[at:at + rng.randrange(2)] = rng.choice("abcé")
        made.append("".join(name))
    rows = [(f"c{i:03}", n) for i, n in enumerate(made)]
    table = spark.createDataFrame(rows, "company_id string, name string")
    key = {r.company_id: r.k for r in table.select("company_id", names.comparable_name("name").alias("k")).collect()}
    want = {}
    for (i, a), (j, b) in combinations(rows, 2):
        longest = max(len(key[i]), len(key[j]))
        if key[i] and key[j] and 20 * (d := distance(key[i], key[j])) <= 3 * longest:
            want[i, j, a, b] = round(1 - d / longest, 9)
    got = names.company_name_matches(table).collect()
    assert {tuple(r)[:4]: round(r.similarity, 9) for r in got} == want and len(got) == len(want) > 40


def test_letters_tell_names_with_the_same_ending_apart(spark):
    rng, tail = random.Random(5), " electronics corporation"
    pairs = [("quibbyx" + tail, "hadfams" + tail)]
    for _ in range(200):
        a = b = "".join(rng.choices("abcdé ", k=rng.randrange(1, 25)))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(b) + 1)
            b = b[:at] + rng.choice(["", "a", "z"]) + b[at + rng.randrange(2):]
        pairs.append((a, b))
    bits = {r.n: (r.bits_0 % 2**64, r.bits_1 % 2**64) for r in spark.createDataFrame([(n,) for p in pairs for n in p], "n string").select("n", *names._letter_bits("n")).collect()}
    missing = lambda a, b: sum((x & ~y).bit_count() for x, y in zip(bits[a], bits[b]))
    least = [max(missing(a, b), missing(b, a)) for a, b in pairs]
    assert least[0] > 3 * len(pairs[0][0]) // 20  # no distance is needed to rule this pair out
    assert all(n <= distance(a, b) for n, (a, b) in zip(least, pairs))


@pytest.mark.parametrize("least", [1, 3])
def test_class_sets_equal_counting_all_subsets(spark, least):
    rng = random.Random(4)
    own = {f"p{i}": set(rng.choices(["A01", "B02", "C03", "D04", "E05"], [5, 4, 3, 2, 1], k=rng.randrange(5))) for i in range(60)}
    rows = [(p, c[0], c + s) for p, cs in own.items() for c in cs for s in "BL"] + [("p0", "A", None), ("p1", "A", "")]
    got = classes.frequent_class_sets(spark.createDataFrame(rows, "patent_id string, section_code string, subclass string"), least)
    filled = [c for c in own.values() if c]
    count, n = Counter(s for c in filled for k in range(1, 6) for s in combinations(sorted(c), k)), len(filled)
    want = {}
    for s, k in count.items():
        if len(s) > 1 and k >= least:
            chance = 1.0
            for c in s:
                chance *= count[c,] / n
            want["|".join(s)] = (len(s), k, round(k / n / chance, 9))
    assert {r.classes: (r.size, r.patent_count, round(r.lift, 9)) for r in got.collect()} == want


def test_no_classes_no_sets(spark):
    assert classes.frequent_class_sets(spark.createDataFrame([], "patent_id string, section_code string, subclass string")).count() == 0


def best_periods(found, sizes):
    """The best choice of periods by trying every one."""
    years = sorted(sizes)
    p = sum(found.values()) / sum(sizes.values())
    if p >= 0.5:
        return set()
    gain = [found.get(y, 0) * log(2) + (sizes[y] - found.get(y, 0)) * log((1 - 2 * p) / (1 - p)) for y in years]
    best = (0.0, 0, ())
    for mask in range(1 << (2 * len(years) - 1)):  # which years are in, and which neighbours are cut apart
        runs = []
        for i in range(len(years)):
            if mask >> i & 1:
                if runs and runs[-1][1] == i - 1 and not mask >> (len(years) + i - 1) & 1:
                    runs[-1][1] = i
                else:
                    runs.append([i, i])
        score = sum(sum(gain[a:b + 1]) - log(len(years)) for a, b in runs)
        best = max(best, (round(score, 9), -sum(b - a + 1 for a, b in runs), tuple(map(tuple, runs))))
    return {(years[a], years[b], sum(found.get(y, 0) for y in years[a:b + 1]), round(sum(gain[a:b + 1]), 6)) for a, b in best[2]}


def test_emerging_terms_equal_trying_all_periods(spark):
    rng = random.Random(6)
    years = {f"p{i}": 2018 + i % 5 for i in range(200)}
    terms = {f"t{k}": [0.02 + 0.5 * (rng.random() < 0.35) for _ in range(5)] for k in range(25)} | {"common": [0.9] * 5}
    tokens = [(p, t, 1) for t, rate in terms.items() for p, y in years.items() if rng.random() < rate[y - 2018]]
    corpus = spark.createDataFrame(list(years.items()), "patent_id string, year int")
    got = {}
    for r in bursts.emerging_terms(spark.createDataFrame(tokens, "patent_id string, term string, n long"), corpus).collect():
        got.setdefault(r.term, set()).add((r.first_year, r.last_year, r.patent_count, round(r.strength, 6)))
    sizes = Counter(years.values())
    want = {t: best_periods(Counter(years[p] for p, u, _ in tokens if u == t), sizes) for t in terms}
    assert got == {t: w for t, w in want.items() if w} and len(got) > 10


def test_no_corpus_no_terms(spark):
    corpus = spark.createDataFrame([], "patent_id string, year int")
    assert bursts.emerging_terms(spark.createDataFrame([], "patent_id string, term string, n long"), corpus).count() == 0


def test_period_estimates_stay_within_five_percent(spark):
    w = jobs._countable(spark, raw_dir("sf0.01"))
    summaries = periods.yearly_inventor_summaries(w)
    got = periods.company_inventors_by_period(summaries, w.patents.select("year"))
    years = w.patents.select(F.col("year").alias("y")).distinct()
    spans = years.select(F.col("y").alias("from_year")).join(years.select(F.col("y").alias("to_year")), F.col("from_year") <= F.col("to_year"))
    exact = (
        w.patent_company.join(w.companies, "company_id").join(w.patents, "patent_id").join(w.patent_inventor, "patent_id")
        .join(spans, F.col("year").between(F.col("from_year"), F.col("to_year")))
        .groupBy("company_id", "from_year", "to_year").agg(F.countDistinct("inventor_id").alias("n"))
    )
    want = {tuple(r)[:3]: r.n for r in exact.collect()}
    found = {(r.company_id, r.from_year, r.to_year): r.approx_inventors for r in got.collect()}
    assert found.keys() == want.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in want.items())


def test_stays_do_not_depend_on_how_rows_are_spread(spark):
    rng = random.Random(9)
    rows = [(who, "country", f"2020-01-{1 + i // 10:02}", f"p{i:04}", rng.choice("AAAB")) for who, n in (("hot", 300), ("x", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "inventor_id string, kind string, day string, patent_id string, value string").withColumn("filing_date", F.to_date("day"))
    want, last = Counter(), None
    for who, _, day, patent, value in sorted(rows):
        if (who, value) != last:
            number = 1 if last is None or last[0] != who else number + 1
            last = who, value
        want[who, number, value] += 1
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for merge in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
        try:
            got = {(r.inventor_id, r.stay, r.value): r.patent_count for r in careers.stays(df).collect()}
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        assert got == want
