"""Filter pages by rules on their URL and, where no rule fits, by the reputation of their host.

Pages that a rule judges are labelled outcomes. A host's share of allowed pages
is estimated by empirical Bayes: its own outcomes are added to a beta prior
centred on its registered domain, the domain's to one centred on its public
suffix, and the suffix's to one centred on all pages. The strength of each
prior is fitted to how much the groups of that level differ. A page is blocked
where even the upper posterior bound of its host is low.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# host, start of the path, allowed
RULES = (
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
)
# Labels under which country registries commonly sell names, as in co.uk.
SECOND_LEVELS = ("ac", "co", "com", "edu", "gen", "go", "gob", "gouv", "gov", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch")
LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case (A-Z); empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain_of(host: Column) -> Column:
    """The last two labels, or three where the last two are a country's second level such as ``co.uk``."""
    second = f"(?:(?:{'|'.join(SECOND_LEVELS)})\\.[a-z]{{2}}|[^.]+)"
    found = F.regexp_extract(host, rf"([^.]+\.{second})$", 1)
    return F.when(found == "", host).otherwise(found)


def suffix_of(domain: Column) -> Column:
    return F.regexp_replace(domain, r"^[^.]*\.", "")


def with_domains(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Add each distinct ``host``'s registered ``domain`` and public ``suffix``.

    ``suffixes`` has a column ``suffix`` with the entries of a public suffix list:
    ``or.jp``, ``*.ck`` (any label before it belongs to the suffix) or ``!www.ck``
    (an exception to that). The longest one that fits counts, else the last label.
    Without a list, the suffix is the last label or a common second level of a country.
    """
    if suffixes is None:
        return hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("domain")))
    entry = F.lower(F.trim("suffix"))
    more = F.when(entry.startswith("!"), -1).when(entry.startswith("*."), 1).otherwise(0)
    known = suffixes.select(F.regexp_replace(entry, r"^(!|\*\.)", "").alias("ending"), more.alias("more")).distinct()
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, -n, n), ".")
    endings = hosts.select("host", F.size(labels).alias("labels"), F.inline(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.struct(n.alias("n"), last(n).alias("ending")))))
    length = F.col("n") + F.col("more")
    fits = endings.join(known, "ending").where(length <= F.col("labels"))
    longest = fits.groupBy("host").agg(F.max(F.struct(F.col("more") == -1, length.alias("length")))["length"].alias("length"))
    length = F.coalesce("length", F.lit(1))
    return (
        hosts.join(longest, "host", "left")
        .withColumn("suffix", last(length)).withColumn("domain", last(F.least(length + 1, F.size(labels)))).drop("length")
    )


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, bool]]) -> Column:
    """``rule`` (host and path) and ``allowed`` of the longest rule that fits, else NULL; rules are a short list."""
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(allowed).alias("allowed")),
        )
        for h, p, allowed in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    nothing = F.lit(None).cast("struct<rule:string,allowed:boolean>")
    return F.coalesce(*fits, nothing)


def reputation(hosts: DataFrame) -> DataFrame:
    """Beta posterior of each ``host`` from its ``good`` and ``bad`` outcomes: ``host``, ``a`` and ``b``.

    ``hosts`` also has ``domain`` and ``suffix``. A level's prior strength comes
    from the variance of its groups' shares beyond chance, between 1 and 1000.
    """
    everything = hosts.agg(F.coalesce(F.sum("good"), F.lit(0)).alias("g"), F.coalesce(F.sum("bad"), F.lit(0)).alias("b"))
    good, bad = everything.first()
    rows = hosts.withColumn("mean", F.lit((good + 1) / (good + bad + 2)))
    for level in LEVELS:
        groups = rows.groupBy(level).agg(F.sum("good").alias("g"), F.sum("bad").alias("b"), F.first("mean").alias("prior"))
        n = F.col("g") + F.col("b")
        excess = F.pow(F.col("g") - n * F.col("prior"), 2.0) - n * F.col("prior") * (1 - F.col("prior"))
        scale = (n * (n - 1)) * F.col("prior") * (1 - F.col("prior"))
        found = groups.agg(F.sum(excess).alias("excess"), F.sum(scale).alias("scale")).first()
        within = (found["excess"] or 0.0) / found["scale"] if found["scale"] else 0.0
        strength = min(max(1 / within - 1, 1.0), 1000.0) if within > 0 else 1000.0
        a, b = F.col("prior") * strength + F.col("g"), (1 - F.col("prior")) * strength + F.col("b")
        posterior = groups.select(level, a.alias("a"), b.alias("b"))
        if level == "host":
            return posterior
        rows = rows.drop("mean").join(posterior.select(level, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean")), level)


def judge(
    pages: DataFrame, rules: Sequence[tuple[str, str, bool]] = RULES, least: float = 0.5, deviations: float = 1.645,
    suffixes: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``host_bound`` to pages with a ``url``.

    ``rule`` is the longest that fits, NULL without one. ``verdict`` is the
    rule's, else ``block`` where the host's upper bound (posterior mean plus
    ``deviations`` standard deviations) lies below ``least``, else ``allow``.
    Hosts are grouped by :func:`with_domains`, which takes the public ``suffixes``.
    A URL that is NULL or has no ``://`` has an empty host like any other host.
    Columns of these names are replaced; repeated pages are judged alike.
    """
    parts = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = parts.withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    count = lambda allowed: F.count(F.when(F.col("_fit.allowed") == allowed, 1))
    hosts = with_domains(ruled.groupBy("host").agg(count(True).alias("good"), count(False).alias("bad")), suffixes).checkpoint()
    a, b = F.col("a"), F.col("b")
    upper = a / (a + b) + deviations * F.sqrt(a * b / (a + b + 1)) / (a + b)
    bounds = reputation(hosts).select("host", F.least(upper, F.lit(1.0)).alias("host_bound"))
    allowed = F.coalesce(F.col("_fit.allowed"), F.col("host_bound") >= least)
    return (
        ruled.drop("rule", "verdict", "host_bound").join(bounds, "host")
        .withColumn("rule", F.col("_fit.rule")).withColumn("verdict", F.when(allowed, "allow").otherwise("block")).drop("_fit")
    )
