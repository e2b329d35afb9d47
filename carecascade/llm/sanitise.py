r"""Personal data and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and telephone
numbers.  Each distinct value is a protected entity.  A term that stands beside
an entity can reveal it even after the value is gone, for instance a name beside
an address.  How much it reveals is measured over the corpus: with N documents,
of which n(e) hold entity e, n(t) term t, and n(e, t) t beside e,

    disclosure = log2(N n(e, t) / (n(e) n(t))) / log2(N / n(e))

is the share of the entity's information that the term carries: 1 if the term
occurs nowhere but beside the entity.  Terms with at least ``general_from`` are
generalised, those with at least ``remove_from`` removed, wherever they occur in
the texts that hold the entity.  To count as evidence, a term must stand
beside the entity in ``min_documents`` documents, of which near-duplicates count
as one.  So a name in a fixed signature is found from the letters that carry it,
but words of a passage that was copied many times are not evidence.

Most entities are in fewer documents than that, where any rare word beside them
would look as revealing as a name.  Two things speak for these.  A term that is
part of the address itself (Brownlow of brownlow@firm.example) needs no further
evidence.  And the addresses of one mail domain count as an entity of their own
too, so what is said beside many of them, such as the firm's name, is found.

A null text counts as empty.  Repeated rows keep a result each.  Other columns pass
through, but for one named spans, which is replaced.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.llm.simhash import near_duplicates
from carecascade.llm.tables import dealt_apart, read_table, sha256_hex, stored

KINDS = ("email", "ip", "card", "phone")
TERM_KINDS = ("general", "remove")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which the look-behind says so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

TERM = r"\p{L}+"
# Terms on either side that count as beside a value; those under LONG_TERM letters come on top, so they don't shorten the reach.
NEAR_TERMS = 5
LONG_TERM = 3
NEAR_CHARACTERS = 200

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string,near:array<string>>>"
SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("value", pa.string()), ("near", pa.list_(pa.string()))]))
PLACE_TYPE = "array<struct<start:int,end:int,kind:string>>"
PLACE_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        done = at + 1
        if domain and start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in a text, by start and then kind."""
    found = [(*span, "email") for span in emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((*m.span(), "ip"))
    for pattern, kind, least, most in ((CARD, "card", 12, 19), (PHONE, "phone", 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind != "card" or passes_luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def closest(terms: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The first of ``terms`` (start, end) up to the last long one that counts as near."""
    long = [i for i, (a, b) in enumerate(terms) if b - a >= LONG_TERM]
    return terms[:long[NEAR_TERMS - 1] + 1] if len(long) >= NEAR_TERMS else terms


def near_terms(text: str, start: int, end: int, spans: list[tuple[int, int, str]], term: regex.Pattern) -> list[str]:
    """The closest terms on both sides of a span, without those inside personal data."""
    left, right = max(0, start - NEAR_CHARACTERS), min(len(text), end + NEAR_CHARACTERS)
    # A term that the edge of the search may cut is left out.
    before = [m.span() for m in term.finditer(text, left, start) if m.start() > left or left == 0]
    after = [m.span() for m in term.finditer(text, end, right) if m.end() < right or right == len(text)]
    return [text[a:b] for a, b in closest(before[::-1]) + closest(after) if not any(a < e and s < b for s, e, _ in spans)]


def term_places(text: str, spans: list[tuple[int, int]], actions: dict[str, str],
                term: regex.Pattern) -> Iterator[tuple[int, int, str]]:
    """(start, end, action) wherever a term with an action occurs outside the personal data, whose spans are sorted."""
    following, reached = 0, 0
    for m in term.finditer(text):
        while following < len(spans) and spans[following][0] < m.end():
            reached = max(reached, spans[following][1])
            following += 1
        action = actions.get(m[0].lower())
        if action and reached <= m.start():
            yield *m.span(), action


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with found: kind, start, end and value of each piece of personal data, and the terms beside it."""
    @F.arrow_udf(SPAN_TYPE)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        term = regex.compile(TERM)
        for batch in batches:
            rows = []
            for value in batch:
                whole = value.as_py() or ""
                spans = personal_spans(whole)
                rows.append([{"kind": k, "start": a, "end": b, "value": whole[a:b],
                              "near": near_terms(whole, a, b, spans, term)} for a, b, k in spans])
            yield pa.array(rows, SPAN_ARROW)

    return docs.withColumn("found", find(F.col(text)))


def term_hashes(text: str = "text") -> Column:
    """Hashes of a text's distinct terms, whatever their case."""
    terms = F.regexp_extract_all(F.col(text), F.lit(f"({TERM})"))
    return F.array_distinct(F.transform(terms, lambda t: F.xxhash64(F.lower(t))))


def term_counts(docs: DataFrame) -> DataFrame:
    """(term_hash, documents): how many texts of the whole corpus hold each term."""
    return (docs.select(F.explode(term_hashes()).alias("term_hash"))
            .groupBy("term_hash").agg(F.count(F.lit(1)).alias("documents")))


def entities_of(kind: Column, value: Column) -> Column:
    """What a value stands for, as (entity, own terms): itself, and for an e-mail address its domain."""
    name = F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit(rf"({TERM})"))
    # An initial stands for too many people.
    parts = F.when(kind == "email", F.filter(name, lambda t: F.length(t) > 1)).otherwise(F.array().cast("array<string>"))
    itself = F.struct(F.xxhash64(kind, F.lower(value)).alias("entity"), parts.alias("own"))
    domain = F.struct(F.xxhash64(F.lit("domain"), F.lower(F.substring_index(value, "@", -1))).alias("entity"),
                      F.array().cast("array<string>").alias("own"))
    return F.when(kind == "email", F.array(itself, domain)).otherwise(F.array(itself))


def revealing_terms(docs: DataFrame, found: DataFrame, general_from: float, remove_from: float,
                    min_documents: int) -> DataFrame:
    """(entity, term_hash, term, action) for terms that reveal an entity.

    ``found`` has row, group (the same for near-duplicate texts), entity, near terms and own terms,
    which are parts of the entity itself.
    """
    total = docs.count()

    def terms(column: str) -> Column:
        return F.transform(column, lambda t: F.struct(F.lower(t).alias("term"), F.lit(column == "own").alias("own")))

    beside = found.select("row", "group", "entity", F.explode(F.concat(terms("near"), terms("own"))).alias("t"))
    pairs = (beside.select("row", "group", "entity", "t.*").groupBy("entity", F.xxhash64("term").alias("term_hash"))
             .agg(F.min("term").alias("term"), F.count_distinct("row").alias("both"), F.count_distinct("group").alias("groups"),
                  F.max("own").alias("own"))
             .filter(F.col("own") | (F.col("groups") >= min_documents)))
    entities = found.groupBy(F.col("entity").alias("_entity")).agg(F.count_distinct("row").alias("entity_documents"))
    counts = term_counts(docs).withColumnRenamed("term_hash", "_term_hash")
    information = F.log2(total / F.col("entity_documents"))
    carried = F.log2(total * F.col("both") / (F.col("entity_documents") * F.col("documents")))
    return (pairs.join(entities, F.col("entity") == F.col("_entity"))
            .join(counts, F.col("term_hash") == F.col("_term_hash"))
            # An entity that every document holds has no information to give away.
            .withColumn("disclosure", F.try_divide(carried, information))
            .filter(F.col("disclosure") >= general_from)
            .select("entity", "term_hash", "term", F.when(F.col("disclosure") >= remove_from, "remove")
                    .otherwise("general").alias("action")))


def hidden_terms(holders: DataFrame, each: DataFrame, actions: DataFrame) -> DataFrame:
    """(row, hidden): the terms with an action anywhere in a text that holds their entity."""
    # Terms meet their actions first: a revealing term has few entities, but a frequent entity can have many terms.
    known = dealt_apart(actions.withColumnsRenamed({"entity": "_entity", "term_hash": "_term_hash"}), "_term_hash")
    held = holders.select(F.col("_row").alias("_held"), F.explode(term_hashes()).alias("term_hash"))
    return (held.join(known, F.col("term_hash") == F.col("_term_hash"))
            .join(each.select("row", "entity").distinct(),
                  (F.col("_held") == F.col("row")) & (F.col("_entity") == F.col("entity")), "left_semi")
            .groupBy(F.col("_held").alias("row"), "term").agg(F.max("action").alias("action"))
            .groupBy("row").agg(F.collect_list(F.struct("term", "action")).alias("hidden")))


def sanitising_spans(docs: DataFrame, general_from: float = 0.8, remove_from: float = 0.95,
                     min_documents: int = 3) -> DataFrame:
    """``docs`` without text, with spans: (start, end, kind) of personal data and of revealing terms, in order."""
    @F.arrow_udf(PLACE_TYPE)
    def places(texts: pa.Array, found: pa.Array, hidden: pa.Array) -> pa.Array:
        term, rows = regex.compile(TERM), []
        for text, own, terms in zip(texts, found, hidden):
            spans = [(f["start"], f["end"]) for f in own.as_py()]
            actions = {h["term"]: h["action"] for h in terms.as_py() or []}
            rows.append([{"start": a, "end": b, "kind": k}
                         for a, b, k in (term_places(text.as_py(), spans, actions, term) if actions else [])])
        return pa.array(rows, PLACE_ARROW)

    kept = [c for c in docs.columns if c not in ("text", "spans")]
    # Only texts with personal data are needed again.
    found = stored(find_personal_data(docs).select(
        F.monotonically_increasing_id().alias("_row"), F.struct(*kept).alias("_kept"), "found",
        F.when(F.size("found") > 0, F.col("text")).alias("text")))
    holders = found.filter(F.size("found") > 0)
    each = (holders.select(F.col("_row").alias("row"), F.explode("found").alias("f"))
            .select("row", "f.near", F.explode(entities_of(F.col("f.kind"), F.col("f.value"))).alias("e"))
            .select("row", "near", "e.entity", "e.own"))
    groups = near_duplicates(holders.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("group"))
    grouped = each.join(groups, F.col("row") == F.col("_row")).drop("_row")
    actions = revealing_terms(docs, grouped, general_from, remove_from, min_documents)
    hidden = hidden_terms(holders, each, actions)
    personal = F.transform("found", lambda f: F.struct(f["start"], f["end"], f["kind"]))
    order = F.array(*map(F.lit, KINDS + TERM_KINDS))
    # Sorted by start, then by the order of the kinds.
    ordered = F.transform(F.array_sort(F.transform(
        F.concat(personal, "terms"),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"),
                           s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return (found.join(hidden, F.col("_row") == F.col("row"), "left")
            .withColumn("terms", places("text", F.col("found"), "hidden"))
            .select("_kept.*", ordered.alias("spans")))


def sanitised_text(text: str | None, spans: list) -> str:
    """A text with personal data and general terms replaced by their kind, and other revealing terms removed."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [(text or "")[done:start], "" if kind == "remove" else f"[{'term' if kind == 'general' else kind}]"]
        done = max(done, end)
    return "".join([*out, (text or "")[done:]])


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` (doc_id, text) with sanitised texts; a document is told by its doc_id, which may be null, and text."""
    told = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    spans = sanitising_spans(told, **thresholds).filter(F.size("spans") > 0)

    @F.arrow_udf("string")
    def rewrite(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([sanitised_text(t.as_py(), [(s["start"], s["end"], s["kind"]) for s in x.as_py() or []])
                         if x.is_valid else t.as_py() for t, x in zip(texts, spans)], pa.string())

    named = (spans.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("spans").alias("_spans"))
             .dropDuplicates(["_doc_id", "_text_hash"]))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    return (docs.join(named, same, "left")
            .withColumn("text", rewrite("text", "_spans")).select(*docs.columns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it and the terms that reveal it stand."""
    found = sanitising_spans(read_table(spark, folder, "documents").select("doc_id", "text"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of_kind(*KINDS)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, sha256_hex(written(base)).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
