"""Personal data: fixed forms, and identifiers found by bootstrapped contexts.

Email addresses, IP addresses, card numbers and phone numbers have forms that
regular expressions find.  Other identifiers, such as member or case numbers,
have no common form but appear where the known ones do ("reach me at ...").
So the known entities are seeds:

1. the two words before each seed are a lexical pattern;
2. patterns and the identifier-like tokens after them form a graph, on which
   Spark passes confidence back and forth: a pattern is as good as what follows
   it in *all* texts, a token as good as its best pattern;
3. tokens after the patterns that stay above a confidence are reported too, and
   are seeds for further patterns.

Everything is row expressions and aggregations.  Offsets count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table

# The expressions start only where a match can begin and never give back
# characters, so that they stay linear in the longest texts.  Those for numbers
# begin with the digit itself: most characters are none, and are passed over
# without looking at what stands around them.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
         r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A word from its first digit on.
NUMBERED = r"[0-9]\S*+"
#: What ``\s`` stands for.
SPACES = " \t\n\x0b\f\r"
#: A number of at most 255, leading zeros allowed.
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")
#: How far back the two words before an entity are looked for.
REACH = 60
#: Characters of a text that are looked up at once.
PAGE = 1024
#: Array elements that are added up at once.
BLOCK = 64
#: One in so many documents is searched for all contexts, the others for those still possible.
FIRST = 64
SPANS = "array<struct<start:int,end:int,value:string>>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, step: Callable[[Column, Column], Column], start: int) -> Column:
    """``step`` over the whole numbers ``values`` up to each one.

    Arrays are copied when they grow, so results gather in short blocks: first
    what each block amounts to, then the results within it.
    """
    join = lambda found, value: F.concat(found, F.array(step(F.element_at(found, -1), value)))
    cut = lambda all: F.transform(F.sequence(F.lit(0), F.greatest(F.size(all) - 1, F.lit(0)), F.lit(BLOCK)),
                                  lambda k: F.slice(all, k + 1, BLOCK))
    totals = lambda blocks: F.transform(blocks, lambda b: F.aggregate(b, F.lit(start), step))
    within = lambda block, base: F.when(block.isNotNull(), F.slice(F.aggregate(block, F.array(base), join), 2, BLOCK))
    return _with(_with(values, cut), lambda blocks: F.flatten(F.array_compact(
        F.zip_with(blocks, F.aggregate(totals(blocks), F.array(F.lit(start)), join), within))))


def _last_word(text: Column) -> Column:
    """What follows the last white space of ``text``."""
    for space in SPACES:
        text = F.substring_index(text, space, -1)
    return text


def _spans(text: str, pattern: str, head: Callable[[Column], Column] = lambda gap: F.lit("")) -> Column:
    """start, end and value of the leftmost non-overlapping matches in ``text``.

    ``head`` gives the end of the text before a match that belongs to its value.
    """
    # What lies between the matches gives their offsets.
    pieces = F.filter(F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                                 lambda m, gap: F.struct(F.concat(head(gap), m).alias("value"),
                                                         (F.length(gap) + F.length(m)).alias("step"))),
                      lambda p: p["value"].isNotNull())
    placed = _with(pieces, lambda found: F.zip_with(
        found, _running(F.transform(found, lambda p: p["step"]), lambda a, n: a + n, 0), lambda p, end: F.struct(
            (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"))))
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(F.array().cast(SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Double every second digit from the right, add all digits: a multiple of 10."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def known_entities(text: str) -> dict[str, Column]:
    """The spans of each kind that has a fixed form; matches that fail a check are dropped."""
    n_digits = lambda value: F.length(_digits(value))
    return {
        "email": F.when(F.contains(text, F.lit("@")), _spans(text, EMAIL)),
        "ip": F.filter(_spans(text, IP), lambda s: F.regexp_like(s["value"], F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))),
        "card": F.filter(_spans(text, CARD), lambda s: _passes_luhn(s["value"])),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            _spans(text, PHONE), lambda s: n_digits(s["value"]).between(8, 15))),
    }


def _with_context(spans: Column, pages: str) -> Column:
    """Add ``before``, the two lower-cased words ahead of each span, empty if there are none.

    ``pages`` is the text cut after every ``PAGE`` characters, so that what is ahead
    of a span is found without counting from the start of the text.
    """
    def before(s: Column, pages: Column) -> Column:
        start = F.greatest(s["start"] - REACH, F.lit(0))
        page = F.floor(start / PAGE).cast("int")
        near = F.concat(F.get(pages, page), F.coalesce(F.get(pages, page + 1), F.lit("")))
        ahead = F.substring(near, start - page * PAGE + 1, s["start"] - start)
        return F.lower(F.concat_ws(" ", F.nullif(F.regexp_extract(ahead, r"(\S+)\s+(\S+)\s+$", 1), F.lit("")),
                                   F.nullif(F.regexp_extract(ahead, r"(\S+)\s+(\S+)\s+$", 2), F.lit(""))))
    return _with(F.col(pages), lambda pages: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), before(s, pages).alias("before"))))


def _apart(spans: Column, known: Column) -> Column:
    """Those of ``spans`` that touch none of ``known``, in order."""
    tagged = lambda side, own: F.transform(side, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(own).alias("own"), s["value"].alias("value")))
    far = 2 ** 31 - 1

    def free(every: Column) -> Column:
        # The latest end of a known span so far, and the earliest start of one still to come.
        ends = _running(F.transform(every, lambda s: F.when(s["own"], 0).otherwise(s["end"])),
                        lambda a, b: F.greatest(a, b), 0)
        starts = F.reverse(_running(F.reverse(F.transform(every, lambda s: F.when(s["own"], far).otherwise(s["start"]))),
                                    lambda a, b: F.least(a, b), far))
        after = F.zip_with(every, ends, lambda s, end: F.when(s["own"] & (end <= s["start"]), s))
        return F.array_compact(F.zip_with(after, starts, lambda s, start: F.when(start >= s["end"], F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))))

    return F.when((F.size(known) > 0) & (F.size(spans) > 0), _with(
        F.array_sort(F.concat(tagged(spans, True), tagged(known, False))), free)).otherwise(spans)


def extracted(docs: DataFrame) -> DataFrame:
    """doc_id, the known entities by kind, and ``other`` identifier-like tokens.

    A token qualifies with six or more characters, three or more of them
    digits, unless it touches a known entity.  Punctuation around it is no
    part of it.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", *[F.coalesce(spans, F.array().cast(SPANS)).alias(kind)
                            for kind, spans in known_entities("text").items()], _spans("text", NUMBERED, _last_word).alias("other"))
    edge = "\"'()[]{}<>.,;:!?"
    inner = F.transform("other", lambda s: F.struct(
        (s["end"] - F.length(F.ltrim(s["value"], F.lit(edge)))).alias("start"),
        (s["start"] + F.length(F.rtrim(s["value"], F.lit(edge)))).alias("end"),
        F.btrim(s["value"], F.lit(edge)).alias("value")))
    long = F.filter(inner, lambda s: (F.length(s["value"]) >= 6) & (F.length(_digits(s["value"])) >= 3))
    pages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    cut = found.select("doc_id", *KINDS, long.alias("other"), pages.alias("pages"))
    return cut.withColumn("other", _apart(F.col("other"), F.concat(*KINDS))).select(
        "doc_id", *[_with_context(F.col(c), "pages").alias(c) for c in (*KINDS, "other")])


def _counted(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``contexts`` with the places where each stands in ``docs`` added to its ``total``."""
    words = docs.select(F.split(F.lower("text"), r"\s+").alias("words"))
    pairs = F.transform("words", lambda w, i: F.when(
        i < F.size("words") - 2, F.concat_ws(" ", w, F.get("words", i + 1))))
    places = (words.select(F.explode_outer(pairs).alias("before")).join(contexts.select("before"), "before")
              .groupBy("before").agg(F.count(F.lit(1)).alias("places")))
    return contexts.join(places, "before", "left").select(
        "before", "n", (F.col("total") + F.coalesce("places", F.lit(0))).alias("total"))


def possible_contexts(docs: DataFrame, edges: DataFrame, confidence: float, min_values: int) -> DataFrame:
    """``before`` and its occurrences ``total``, for the contexts that may reach ``confidence``.

    These stand before ``min_values`` different tokens or more, and their share of
    occurrences before any token is high enough.

    In a large corpus every common word pair stands before ``min_values`` tokens by
    chance.  Totals only grow, so a pair that is too common in the ``FIRST`` part of
    the documents is out, and the other documents are searched for the rest alone.
    """
    contexts = staged(edges.groupBy("before").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("values"))
                      .filter(F.col("values") >= min_values)
                      .select("before", "n", F.lit(0).cast("bigint").alias("total")), "contexts")
    first = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0
    for part in (first, ~first):
        contexts = staged(_counted(docs.filter(part), contexts).filter(F.col("n") >= confidence * F.col("total")),
                          "contexts")
    return contexts.filter("total > 0").select("before", F.greatest("total", "n").alias("total"))


def confident_patterns(docs: DataFrame, found: DataFrame, confidence: float = 0.5, rounds: int = 3,
                       min_values: int = 5, generations: int = 3) -> DataFrame:
    """``before``: the two-word contexts after which identifiers are to be expected.

    A pattern needs ``min_values`` different seeds, in a corpus of any size.  What
    confident patterns find is a seed in the next of the ``generations``.
    """
    def instances(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["before"].alias("before"), s["value"].alias("value"), F.lit(kind != "other").alias("seed")))

    rows = (found.select(F.explode(F.concat(*[instances(kind) for kind in (*KINDS, "other")])).alias("s"))
            .select("s.*").filter("before <> ''"))
    edges = staged(rows.groupBy("before", "value").agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed")),
                   "contexts")
    graph = staged(edges.join(possible_contexts(docs, edges, confidence, min_values), "before"), "contexts")

    for generation in range(generations):
        if generation:
            proven = graph.join(confident, "before").select("value", F.lit(True).alias("proven")).distinct()
            graph = staged(graph.join(proven, "value", "left").select(
                "before", "value", "n", "total", (F.col("seed") | F.col("proven").isNotNull()).alias("seed")), "contexts")
        tokens = graph.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
        for _ in range(rounds):
            share = F.sum(F.col("n") * F.col("score")) / F.first("total")
            patterns = graph.join(tokens, "value").groupBy("before").agg(
                F.when(F.count_if("seed") >= min_values, share).otherwise(0.0).alias("trust"))
            tokens = graph.join(patterns, "before").groupBy("value").agg(
                F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("trust"))).alias("score"))
        confident = staged(patterns.filter(F.col("trust") >= confidence).select("before"), "contexts")
    return confident


def personal_data(docs: DataFrame, confidence: float = 0.5) -> DataFrame:
    """Counts and spans of personal data in the whole ``text`` of every row.

    ``base_sha256`` is the digest of the fixed-form spans, written as
    kind:start:end and joined by commas; ``spans`` holds these and, as kind
    ``id``, what the patterns found.  A null text counts as empty and has no
    spans.  Rows that share an id are searched each on its own.
    """
    found = staged(extracted(docs).withColumn("row", F.monotonically_increasing_id()), "personal_data")
    patterns = confident_patterns(docs, found, confidence)
    written = lambda kind, spans: F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    base = F.concat(*[written(kind, F.col(kind)) for kind in KINDS])
    learned = (found.select("row", F.explode("other").alias("s")).select("row", "s.start", "s.end", "s.before")
               .join(patterns, "before").groupBy("row")
               .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("learned")))
    more = F.coalesce(written("id", F.col("learned")), F.array().cast("array<string>"))
    return found.join(learned, "row", "left").select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, more), ",").alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
