"""Personal data against the plain patterns, and terms that reveal it.  All personal data here is made up."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carecascade.llm import sanitise

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            out += [(*m.span(), kind)] * good
    return sorted(out, key=lambda s: (s[0], sanitise.KINDS.index(s[2])))


@settings(max_examples=2000, deadline=None)
@given(st.text(alphabet="a@.-+ 0125(é_", max_size=60))
def test_spans_equal_the_plain_patterns(text):
    assert sanitise.personal_spans(text) == plain_spans(text)


def test_known_values_and_long_runs():
    text = "é ann@x.org, 4111 1111-1111 1111; +1 (017) 555-7713 or 10.0.0.255. 10.0.0.256"
    assert [k for *_, k in sanitise.personal_spans(text)] == ["email", "card", "phone", "ip"]
    for run in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+1 " * 100_000, "@" * 100_000, "a." * 100_000 + "@"):
        sanitise.personal_spans(run)


def corpus(spark):
    """An address always beside one surname, in changing words; a passage with another address copied often."""
    words = [f"{a}{b}{c}" for a in "klmnp" for b in "aeiou" for c in "rstvw"]
    rows = [(i, f"{words[3 * i]} with Brownlow {words[3 * i + 1]} the jo@mail.example.com and {words[3 * i + 2]} the", "x")
            for i in range(6)]
    rows += [(i, "ask Copied beside the al@mail.example.com for more of it", "x") for i in range(10, 20)]
    rows += [(i, f"and with the {words[i]} of it", "x") for i in range(20, 90)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "jo@mail.example.com", "x"), (103, "and with the", "x"), (103, "and with the", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_only_terms_that_stand_for_an_entity_are_hidden(spark):
    docs = corpus(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    hidden = {texts[r.doc_id][s.start:s.end] for r in sanitise.sanitising_spans(docs).collect() for s in r.spans
              if s.kind in sanitise.TERM_KINDS}
    assert hidden == {"Brownlow"}
    clean = {r.doc_id: r.text for r in sanitise.sanitise(docs).collect()}
    assert "Brownlow" not in clean[2] and "[email]" in clean[2]
    assert clean[10] == "ask Copied beside the [email] for more of it"
    assert (clean[100], clean[101], clean[102], clean[50]) == (None, "", "[email]", texts[50])


def test_revealing_terms_are_hidden_in_the_whole_text(spark):
    """Made-up letters that name the owner of an address again, far from it; others have the name or address alone."""
    words = [f"{a}{b}{c}{d}" for a in "klmnp" for b in "aeiou" for c in "rstvw" for d in "aeiou"]
    far = {i: " ".join(words[60 * n:60 * n + 60]) for n, i in enumerate([*range(6), 200])}
    rows = [(r.doc_id, f"{r.text} {far[r.doc_id]} so BROWNLOW left" if r.doc_id < 6 else r.text) for r in corpus(spark).collect() if r.text]
    rows += [(200, f"Brownlow wrote this {far[200]} jo@mail.example.com"), (201, "Brownlow wrote this")]
    clean = {r.doc_id: r.text for r in sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i, text in clean.items() if "brownlow" in text.lower()] == [201]
    assert all(text in clean[i] for i, text in far.items())


def test_evidence_is_counted_in_documents_without_their_copies(spark):
    """Made-up letters with one signature, near-copies of a long letter, and an address that occurs twice."""
    words = [f"{a}{b}{c}{d}" for a in "klmnp" for b in "aeiou" for c in "rstvw" for d in "aeiou"]
    rows = [(i, " ".join(words[20 * i:20 * i + 20]) + " regards Quillfeather head of sales jo@mail.example.com") for i in range(6)]
    copied = " ".join(words[200:500]) + " ask Copied at al@mail.example.com"
    rows += [(10 + i, f"{copied} {words[i]}") for i in range(6)]
    rows += [(20 + i, " ".join(words[140 + 20 * i:160 + 20 * i]) + " ask Twice at ed@mail.example.com") for i in range(2)]
    rows += [(30 + i, f"regards head of sales ask at {words[i]}") for i in range(90)]
    clean = {r.doc_id: r.text for r in sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("Quillfeather" in text for text in clean.values())
    assert all(clean[i] == text.replace("al@mail.example.com", "[email]").replace("ed@mail.example.com", "[email]")
               for i, text in rows if i >= 10)


def test_short_names_are_hidden(spark):
    """Made-up letters by people with names of two letters."""
    words = [f"{a}{b}{c}{d}" for a in "klmnp" for b in "aeiou" for c in "rstvw" for d in "aeiou"]
    rows = [(i, " ".join(words[20 * i:20 * i + 20]) + (" it is Ng of jo@mail.example.com" if i % 2 else " it is 王伟, al@mail.example.com"))
            for i in range(12)]
    rows += [(30 + i, f"it is of {words[i]}") for i in range(90)]
    clean = [r.text for r in sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert not any("Ng" in text or "王伟" in text for text in clean)
    assert sum("it is" in text for text in clean) == len(rows)


def test_result_has_every_row(spark, tmp_path):
    corpus(spark).drop("spans").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sanitise.personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == corpus(spark).count()
    assert sum(r.n_email for r in rows) == 17
    corpus(spark).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert sanitise.personal_data(spark, f"{tmp_path}/none").count() == 0


def test_rows_without_an_own_id_are_cleaned_too(spark):
    """Made-up rows: no id, and one id for two texts whose addresses stand in different places."""
    rows = [(None, "write to jo@mail.example.com"), (None, None), (1, "al@mail.example.com is here"), (1, "here is al@mail.example.com")]
    clean = sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, clean), key=str) == sorted(
        [(None, "write to [email]"), (None, None), (1, "[email] is here"), (1, "here is [email]")], key=str)


def test_names_inside_a_rare_address_are_hidden(spark):
    """Made-up letters whose writers' addresses occur once or twice, beside words that are as rare."""
    words = [f"{a}{b}{c}{d}" for a in "klmnp" for b in "aeiou" for c in "rstvw" for d in "aeiou"]
    rows = [(1, f"{words[0]} Winterbourne wrote: {words[1]} j.winterbourne@one.example {words[2]}"),
            (2, f"{words[3]} ask Tolliver, {words[4]} TOLLIVER@two.example {words[5]}"),
            (3, f"{words[6]} {words[7]} tolliver@two.example"), (4, "Winterbourne is a village, info is there"),
            (5, f"{words[8]} for info ask info@three.example")]
    rows += [(10 + i, f"for info ask {words[20 + i]}") for i in range(90)]
    clean = {r.doc_id: r.text for r in sanitise.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[1].split() == [words[0], *(["[term]"] if "[term]" in clean[1] else []), "wrote:", words[1], "[email]", words[2]]
    assert clean[2].split() == [words[3], "ask", ",", words[4], "[email]", words[5]]
    assert (clean[4], clean[5]) == (rows[3][1], f"{words[8]} for info ask [email]")


def test_disclosure_equals_the_measure_worked_out_term_by_term(spark):
    """A made-up corpus in which terms stand beside an address more or less exclusively."""
    rows = [(i, " ".join(f"w{'abcdefghij'[i // d % 10]}{'abcdefghij'[d % 10]}" for d in (1, 2, 3, 5, 7))
             + (f" Often{'xyz'[i % 3]} jo@mail.example" if i % 4 == 0 else f" Often{'xyz'[i % 2]}")) for i in range(120)]
    holds, beside, counts = defaultdict(set), defaultdict(set), Counter()
    term = regex.compile(sanitise.TERM)
    for i, text in rows:
        counts.update({t.lower() for t in term.findall(text)})
        spans = sanitise.personal_spans(text)
        for a, b, _ in spans:
            holds[text[a:b]].add(i)
            for t in sanitise.near_terms(text, a, b, spans, term) + ["jo"]:
                beside[text[a:b], t.lower()].add(i)
    want = {}
    for (entity, t), both in beside.items():
        n = len(holds[entity])
        share = math.log2(120 * len(both) / (n * counts[t])) / math.log2(120 / n)
        if share >= 0.3 and (len(both) >= 3 or t == "jo"):
            want[t] = "remove" if share >= 0.9 else "general"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    each = (sanitise.find_personal_data(docs).select(F.col("doc_id").alias("row"), F.col("doc_id").alias("group"), F.explode("found").alias("f"))
            .select("row", "group", F.xxhash64("f.value").alias("entity"), "f.near", F.array(F.lit("jo")).alias("own")))
    got = {r.term: r.action for r in sanitise.revealing_terms(docs, each, 0.3, 0.9, 3).collect()}
    assert got == want and set(want.values()) == {"remove", "general"}
