"""The filter and source audits against plain counting, on small made-up rows and one real table."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import divergence_audit, jobs
from skyledger.llm.divergence_audit import source_divergence
from skyledger.llm.filter_audit import filter_interactions, shapley_values, with_text_checks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, part string, count string, term string, failed string"


def made_up_documents() -> list[tuple]:
    """Rows of few words with copies, nulls, capitals, signs, accents, an own language and a long text."""
    random, rows = Random(5), []
    for i in range(240):
        words = [random.choice(("alpha", "Beta", "GAMMA", "été", "ÉTÉ", "delta#", "don't", "漢字", "x" * random.randint(1, 9))) for _ in range(random.choice((3, 60, 90)))]
        rows.append((i, " ".join(words), random.choice(("en", "fr", None)), random.choice(("hot", "hot", "web", "", None, "rare" if i < 4 else "news"))))
    rows += [(300 + i, rows[i % 3][1], "en", "hot") for i in range(40)]  # copies
    rows += [(400, None, "en", "web"), (401, "", "en", "hot"), (402, " \n", None, None), (403, "12 + 3 $", "zz", "digits"), (404, "", "zz", "web"),
             (405, "long " * 50_000 + "End|", "en", "long"), (None, "no id", "en", "hot"), (None, "no id", "en", "hot"), (7, rows[7][1], "en", "hot")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in made_up_documents()], SCHEMA).repartition(5)


def test_shapley_values_are_mean_contributions_over_all_orders():
    random = Random(1)
    for n in range(1, 6):
        removed = [0, *(random.randint(0, 1000) for _ in range((1 << n) - 1))]
        want = [Fraction(0)] * n
        for order in (orders := list(permutations(range(n)))):
            before = 0
            for i in order:
                want[i] += Fraction(removed[before | 1 << i] - removed[before], len(orders))
                before |= 1 << i
        assert shapley_values(removed) == want


def simulated_filters(rows: list[tuple], labels: dict) -> dict:
    """Apply the five checks in every order, document by document."""
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, _, source in rows:
        text = text or ""
        words = WORD.findall(text)
        failed = {k for k, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i}.items() if bad}
        fails.append((source or "", failed, *labels.get(i, (0, 0))))
    out = {}
    for part in {p for p, *_ in fails}:
        own, shares, steps = [x[1:] for x in fails if x[0] == part], Counter(), []
        for order in permutations("ABCDE"):
            left = own
            for step, k in enumerate(order, 1):
                gone, left = [x for x in left if k in x[0]], [x for x in left if k not in x[0]]
                shares[k] += len(gone)
                steps.append((k, "".join(order), step, len(left), len(gone), sum(k in x[0] for x in own) - len(gone), sum(x[0] == {k} for x in own), sum(x[1] for x in gone), sum(x[2] for x in gone)))
        out |= {(part, order, step): (*numbers, shares[k]) for k, order, step, *numbers in steps}
    return out


def audited(rows) -> dict:
    return {tuple(r[:3]): tuple(r[3:]) for r in rows.collect()}


def test_filter_audit_matches_a_simulation(spark, docs):
    labels = {i: (i % 3 == 0, i % 7 == 0) for i in range(0, 300, 2)}
    frame = spark.createDataFrame([(i, *map(int, x)) for i, x in labels.items()], "doc_id long, good int, toxic int")
    checked = with_text_checks(docs).join(frame, "doc_id", "left")
    found = filter_interactions(checked, "source", {k: F.col(c) for k, c in jobs.FILTERS.items()}, {"good_lost": F.col("good") == 1, "toxic_lost": F.col("toxic") == 1})
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert audited(found) == simulated_filters(made_up_documents(), labels)


def test_filter_audit_of_a_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert audited(jobs.audit_filters(spark, folder)) == simulated_filters(rows, labels)


def test_no_documents_give_no_audit(docs):
    none = docs.limit(0)
    assert filter_interactions(with_text_checks(none), "source", {"A": F.col("few_words")}, {}).count() == 0
    assert source_divergence(none).count() == 0


def counted_divergence(rows: list[tuple], top: int) -> set:
    """All rows of the source audit, from one evaluation for each term and pair of sources."""
    uses, holds, values, out = defaultdict(Counter), defaultdict(Counter), {}, set()
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        holds[lang or ""].update(set(terms))
    for lang in holds:
        kept = [t for t, n in holds[lang].items() if n >= 3]

        def parts(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own = {s: parts(c) for (x, s), c in uses.items() if x == lang}
        everything = parts(sum((c for (x, _), c in uses.items() if x == lang), Counter()))
        values |= {(lang, s, "pair"): {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in own.items() if o != s} for s, p in own.items()}
        values |= {(lang, s, "term"): {t: (p[t] - q) ** 2 // q for t, q in everything.items() if uses[lang, s][t] and p[t] > q} for s, p in own.items()}
    for key, found in values.items():
        best = sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))
        out |= {(*key, item, value, k) for k, (item, value) in enumerate(best, 1) if key[2] == "pair" or k <= top}
    return out


def test_source_audit_matches_plain_counting(docs, monkeypatch):
    want = counted_divergence(made_up_documents(), top=4)
    for block in (50_000, 7):  # all terms in one block, and in several
        monkeypatch.setattr(divergence_audit, "BLOCK_COUNTS", block)
        rows = source_divergence(docs, top_terms=4).collect()
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_source_audit_of_a_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    found = jobs.audit_sources(spark, folder).collect()
    assert {tuple(r) for r in found} == counted_divergence(rows, top=200)
