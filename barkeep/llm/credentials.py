"""Find credentials in texts: by their form, and by how random a string is.

Three patterns find assignments, access keys and long hexadecimal runs. What
they miss is looked for among long unbroken strings. Each string's encoding is
inferred from its characters, and three tests ask whether it could be random in
that alphabet: chi-squared uniformity, runs, and serial correlation.

Random strings give p-values spread evenly over 0 to 1, words and paths give
values near 0. So the upper half of the p-values of all strings of one encoding
and length class tells how many random ones there are, and from which p-value on
the share of ordinary strings stays below the false-discovery rate. A lone key
may well lie in the lower half, so each class is taken to hold two random strings
more than show; where there are none, about as many ordinary ones may be reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.llm.fingerprints import let

# kind, pattern, group whose length counts, least length of that group
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
STRINGS = r"[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
P_BINS = 20
UNSEEN = 2  # random strings that a class is taken to hold beyond those that show
GROUP = 256
LEAST_P = 0.01  # below it a string is ordinary, however many random ones there are


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Every match from left to right as ``start``, ``end`` (code points, end exclusive), ``text`` and ``part``, the group."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    none = F.array().cast("array<struct<start:int,end:int,text:string,part:string>>")

    def place(first: Column):
        def add(seen: Column, m: Column) -> Column:
            start = F.coalesce(F.try_element_at(seen, F.lit(-1))["end"], first) + F.length(m["before"])
            one = F.struct(start.alias("start"), (start + F.length(m["text"])).alias("end"), m["text"].alias("text"), m["part"].alias("part"))
            return F.when(m["text"].isNull(), seen).otherwise(F.concat(seen, F.array(one)))

        return add

    # Appending copies a list, so long ones are placed in groups, each from where the one before it ends.
    width = lambda group: F.aggregate(group, F.lit(0), lambda n, m: n + F.length(m["before"]) + F.coalesce(F.length(m["text"]), F.lit(0)))
    first = lambda groups: F.aggregate(groups, F.array(F.lit(0)), lambda at, group: F.concat(at, F.array(F.element_at(at, -1) + width(group))))
    placed = lambda groups: F.flatten(F.zip_with(
        groups, F.slice(first(groups), F.lit(1), F.size(groups)), lambda group, at: F.aggregate(group, none, place(at))
    ))
    return F.when(text.rlike(pattern), let(in_groups(found), placed)).otherwise(none)


def in_groups(items: Column) -> Column:
    """An array that isn't empty as an array of arrays of up to ``GROUP`` items."""
    return let(items, lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / GROUP)), lambda i: F.slice(all_, (i * GROUP + 1).cast("int"), F.lit(GROUP))))


def _spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def formed(text: Column) -> Column:
    """The spans that the patterns find, by start, then in the order of the patterns."""

    def long_enough(least: int):
        return lambda m: F.length(m["part"]) >= least

    kinds = [
        _spans(F.filter(matches(text, pattern, group), long_enough(least)), kind, rank)
        for rank, (kind, pattern, group, least) in enumerate(FORMS)
    ]
    return F.sort_array(F.concat(*kinds))


def _tail(z: Column) -> Column:
    """P(standard normal > z), within 0.0002; 0 where a test has no value because the string hardly varies."""
    bounded = F.greatest(F.lit(-8.0), F.least(z, F.lit(8.0)))
    return F.coalesce(1 / (1 + F.exp(1.5976 * bounded + 0.07056 * bounded * bounded * bounded)), F.lit(0.0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _uniformity(text: Column, alphabet: Column, n: Column) -> Column:
    """Chi-squared test that all characters of the alphabet are equally likely."""
    count = lambda c: (n - F.length(F.replace(text, c, F.lit("")))).cast("double")
    squares = _total(F.transform(F.split(alphabet, ""), lambda c: count(c) * count(c)))
    free = F.length(alphabet) - 1
    ratio = (F.length(alphabet) * squares / n - n) / free
    spread = 2 / (9 * free)
    return _tail((F.pow(ratio, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))


def _runs(high: Column, n: Column) -> Column:
    """Wald-Wolfowitz test: how often the string moves between the halves of the alphabet."""
    n_high = F.size(F.filter(high, lambda h: h))
    changes = F.size(F.filter(F.zip_with(F.slice(high, 1, n - 1), F.slice(high, 2, n - 1), lambda a, b: a != b), lambda c: c))
    twice = 2.0 * n_high * (n - n_high) / n
    return 2 * _tail(F.abs(F.try_divide(changes - twice, F.sqrt(F.greatest(twice * (twice - 1) / (n - 1), F.lit(0.0))))))


def _serial(values: Column, n: Column) -> Column:
    """Correlation of each character's place in the alphabet with the next one's."""

    def test(v: Column) -> Column:
        spread = _total(F.transform(v, lambda x: x * x))
        products = F.zip_with(F.slice(v, 1, n - 1), F.slice(v, 2, n - 1), lambda a, b: a * b)
        return 2 * _tail(F.abs(F.try_divide(_total(products), spread) * F.sqrt(n)))

    return let(_total(values) / n, lambda mean: let(F.transform(values, lambda x: x - mean), test))


def randomness(string: Column) -> Column:
    """``encoding``, ``length_class`` (each twice as long as the last) and ``p`` of a string of 2 characters or more.

    A small ``p`` says that the string isn't random in its alphabet: it is the
    least of the three tests' p-values, corrected for taking the least.
    """
    body = F.translate(string, "-_", "+/")
    encoding = F.when(body.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(body.rlike("^[A-Z2-7]+$"), "base32").otherwise("base64")
    alphabets = F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair])

    def combined(s: Column) -> Column:
        n = F.length(s["text"])
        tests = lambda v: F.least(
            _uniformity(s["text"], s["alphabet"], n),
            _runs(F.transform(v, lambda x: x >= F.length(s["alphabet"]) / 2), n),
            _serial(v, n),
        )
        p = let(F.transform(F.split(s["text"], ""), lambda c: (F.position(c, s["alphabet"]) - 1).cast("double")), tests)
        return F.struct(
            s["encoding"].alias("encoding"), F.floor(F.log2(n.cast("double"))).cast("int").alias("length_class"),
            (1 - F.pow(1 - F.least(p, F.lit(1.0)), F.lit(3.0))).alias("p"),
        )

    return let(
        let(encoding, lambda e: F.struct(
            e.alias("encoding"), F.when(e == "hex", F.lower(body)).otherwise(body).alias("text"), F.element_at(alphabets, e).alias("alphabet"),
        )),
        combined,
    )


def strings(text: Column) -> Column:
    """The long unbroken strings of a text with their place and randomness."""
    return F.transform(
        matches(text, STRINGS),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), randomness(m["text"]).alias("test")),
    )


def least_p(documents: DataFrame, rate: float = 0.05) -> dict[tuple[str, int], float]:
    """The p-value from which strings count as random, by encoding and length class; classes without any are left out.

    It is the lowest at which at most ``rate`` of the strings above it are
    expected to be ordinary. All documents count. The result has one entry for
    each alphabet and doubling of the length at most.
    """
    test = documents.select(F.explode(strings(F.coalesce("text", F.lit("")))["test"]).alias("test"))
    bins = test.groupBy("test.encoding", "test.length_class", F.least(F.floor(F.col("test.p") * P_BINS), F.lit(P_BINS - 1)).alias("bin")).count()
    counts: dict[tuple[str, int], list[int]] = {}
    for encoding, length_class, at, count in bins.collect():
        counts.setdefault((encoding, length_class), [0] * P_BINS)[at] = count
    cuts = {}
    for group, by_bin in counts.items():
        random = 2 * sum(by_bin[P_BINS // 2 :]) + UNSEEN
        for at in range(P_BINS):
            above = sum(by_bin[at:])
            if above and above - random * (1 - at / P_BINS) <= rate * above:
                cuts[group] = max(at / P_BINS, LEAST_P)
                break
    return cuts


def find_secrets(documents: DataFrame, rate: float = 0.05) -> DataFrame:
    """Add ``secrets`` to documents with a ``text``: an array of ``start``, ``rank``, ``end``, ``kind``, sorted.

    Starts and ends count code points, ends are exclusive. Kinds are those of
    ``FORMS`` and, for strings that are only found by the tests, ``random``;
    these never overlap a span of another kind. NULL and empty texts have no
    spans. A column named ``secrets`` is replaced.
    """
    cuts = least_p(documents, rate)
    text = F.coalesce("text", F.lit(""))
    found = formed(text)
    if cuts:
        least = F.create_map(*[F.lit(x) for (encoding, size), p in cuts.items() for x in (f"{encoding}{size}", p)])
        accepted = lambda s: s["test"]["p"] >= F.get(F.array(F.element_at(least, F.concat(s["test"]["encoding"], s["test"]["length_class"].cast("string")))), 0)
        random = _spans(F.filter(strings(text), accepted), RANDOM, len(FORMS))
        found = let(found, lambda known: F.sort_array(F.concat(known, F.filter(
            random, lambda r: ~F.exists(known, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))
        ))))
    return documents.withColumn("secrets", found)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or chain of overlapping spans, replaced by one mark; NULL stays NULL."""
    def cut(s: Column, span: Column) -> Column:
        fresh = F.concat(s["done"], F.substring(s["text"], s["at"] - s["first"] + 1, span["start"] - s["at"]), F.lit(mark))
        return F.struct(
            F.when((span["start"] >= s["at"]), fresh).otherwise(s["done"]).alias("done"), F.greatest(s["at"], span["end"]).alias("at"),
            s["first"].alias("first"), s["text"].alias("text"),
        )

    def cut_group(s: Column, group: Column) -> Column:
        """Work on the part of the text that the group spans, so that long texts aren't searched and copied for every span."""
        end = F.greatest(s["at"], F.array_max(F.transform(group, lambda span: span["end"])))
        part = F.struct(F.lit("").alias("done"), s["at"].alias("at"), s["at"].alias("first"), F.substring(text, s["at"] + 1, end - s["at"]).alias("text"))
        return F.aggregate(group, part, cut, lambda p: F.struct(F.concat(s["done"], p["done"]).alias("done"), p["at"].alias("at")))

    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    rest = lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(in_groups(spans), start, cut_group, rest)).otherwise(text)
