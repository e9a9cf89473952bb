"""URL filtering with allow/block rules, falling back to gradient-boosted trees on URL features."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.rows import unpack_columns, pack_columns
from tillbook.llm.text import bind
from tillbook.operators.joins import broadcast_if_small, join_back
from tillbook.sources.scratch import materialize

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_KINDS = ("top_level", "domain", "extension")
_NUM_FOLDS = 5

# Pseudo-count for smoothing each suffix's block rate toward the global block rate.
_SMOOTHING = 10


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier. ``trees`` is None unless the training sample contained both classes.

    ``suffixes`` holds labelled URL counts per suffix and fold. Each suffix kind has its own table, so the small TLD and
    extension tables are broadcast regardless of the number of domains. This avoids shuffling on low-cardinality keys.
    """

    suffixes: dict[str, DataFrame]
    block_rate: float
    trees: GBTClassificationModel | None


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 15,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train on ``url`` and ``blocked``, skipping nulls. A URL with conflicting labels counts once, as blocked.

    Suffix statistics use all labelled URLs, while the trees are fitted on at most ``max_examples``, sampled by hash.
    Each example uses out-of-fold statistics to prevent target leakage.
    """
    valid_df = labelled.select(
        "url", F.col("blocked").cast("boolean").cast("int").alias("label")
    ).dropna()
    url_labels = valid_df.groupBy("url").agg(F.max("label").alias("label"))
    url_labels = materialize(
        url_labels.withColumn("fold", F.pmod(F.hash("url"), _NUM_FOLDS))
    )
    by_suffix = url_labels.select(
        "fold",
        "label",
        F.explode(F.array(*_extract_suffixes().values())).alias("suffix"),
    )
    fold_filters = [F.col("fold") == fold for fold in range(_NUM_FOLDS)]
    counts = by_suffix.groupBy("suffix").agg(
        F.array(*[F.count_if(in_fold) for in_fold in fold_filters]).alias("seen"),
        F.array(
            *[F.count_if(in_fold & (F.col("label") == 1)) for in_fold in fold_filters]
        ).alias("blocked"),
    )
    counts, block_rate = (
        materialize(counts),
        url_labels.agg(F.avg("label")).first()[0] or 0.0,
    )
    suffixes = {
        kind: broadcast_if_small(counts.where(F.col("suffix").startswith(kind)))
        for kind in _SUFFIX_KINDS
    }
    sample = url_labels.orderBy(F.xxhash64(F.lit(seed), "url"), "url").limit(
        max_examples
    )
    examples = _with_features(materialize(sample), suffixes, block_rate).select(
        "url", "features", "label"
    )
    examples = materialize(examples.repartition(1).sortWithinPartitions("url"))
    if examples.select("label").distinct().count() < 2:
        return UrlModel(suffixes, block_rate, None)
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=2,
        seed=seed,
    )
    return UrlModel(
        suffixes, block_rate, gbt.fit(examples.select(_feature_vector(), "label"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``risk`` and ``verdict`` (allow or block).

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest match takes precedence; ties go to the longer host, then to the block
    rule. If no rule matches, the URL is blocked when ``risk`` is at least ``threshold``.

    Null URLs and URLs without ``://`` get an empty host and path and fall back to the model. Rules containing nulls are
    ignored. Long URLs are not truncated. Duplicate rows get identical results, and existing columns with the same
    names as the new ones are overwritten. Empty input returns an empty DataFrame.
    """
    url = F.col("url")
    df = pack_columns(
        pages,
        url,
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.lit(-1).alias("fold"),
    )
    with_rules = join_back(
        df, _match_rules_by_host(df.select("host").distinct(), rules), ["host"], "left"
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    scored = _with_risk(with_rules.withColumn("winner", best_match), model)
    prediction = F.when(F.col("risk") >= threshold, "block").otherwise("allow")
    classified = scored.withColumns(
        {
            "rule": F.col("winner.rule"),
            "verdict": F.coalesce("winner.verdict", prediction),
        }
    )
    return unpack_columns(classified, "host", "path", "rule", "risk", "verdict")


def _match_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect each host's suffix-matched ``rules`` as structs whose max takes precedence. Drops unmatched hosts."""
    rule_host = F.translate("host", ascii_uppercase, ascii_lowercase)
    rule_text = F.concat(rule_host, "path")
    precedence = [
        F.length(rule_text).alias("length"),
        F.length(rule_host).alias("reach"),
        F.col("verdict"),
    ]
    rule = F.struct(*precedence, rule_text.alias("rule"), "path")
    valid_rules = (
        rules.select("host", "path", "verdict")
        .dropna()
        .select(rule_host.alias("suffix"), rule.alias("rule"))
    )
    max_labels = (
        valid_rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )
    suffixes = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    matches = hosts.select("host", F.explode(suffixes).alias("suffix")).join(
        valid_rules, "suffix"
    )
    return materialize(
        matches.groupBy("host").agg(F.collect_set("rule").alias("rules"))
    )


def _with_risk(df: DataFrame, model: UrlModel) -> DataFrame:
    if model.trees is None:
        return df.withColumn("risk", F.lit(model.block_rate))
    features_df = _with_features(df, model.suffixes, model.block_rate).withColumn(
        "features", _feature_vector()
    )
    return model.trees.transform(features_df).withColumn(
        "risk", vector_to_array(F.col("probability"))[1]
    )


def _with_features(
    df: DataFrame, suffixes: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    """Add a ``features`` array: lexical features, then each suffix's out-of-fold block rate and log frequency."""
    features = _lexical_features()
    for kind, suffix in _extract_suffixes().items():
        counts = (
            suffixes[kind]
            .select("suffix", F.struct("seen", "blocked"))
            .toDF(kind, f"{kind}_counts")
        )
        df = join_back(df.withColumn(kind, suffix), counts, [kind], "left")
        n_seen, n_blocked = (
            _out_of_fold_count(F.col(f"{kind}_counts.{name}"))
            for name in ("seen", "blocked")
        )
        features += [
            (n_blocked + _SMOOTHING * block_rate) / (n_seen + _SMOOTHING),
            F.log1p(n_seen),
        ]
    return df.withColumn(
        "features", F.array(*[feature.cast("double") for feature in features])
    )


def _out_of_fold_count(counts: Column) -> Column:
    """Sum the counts excluding the row's own fold, rescaled to estimate the total over all folds."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)
    out_of_fold = (total - F.get(counts, F.col("fold"))) * _NUM_FOLDS / (_NUM_FOLDS - 1)
    return F.coalesce(out_of_fold, total, F.lit(0))


def _lexical_features() -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = extract_host(url), extract_path(url)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return [
        *[F.length(text) for text in (url, host, path)],
        count_matches(path, "[^/]+"),
        count_matches(host, "[^.]+"),
        count_matches(host, "-"),
        count_matches(_extract_url_part(url, 3), "[^&;]+"),
        count_matches(url, "[%@]"),
        *[
            feature_fn(text)
            for feature_fn in (digit_ratio, _entropy)
            for text in (url, host)
        ],
    ]


def _entropy(text: Column) -> Column:
    """Compute a text's Shannon entropy in bits, using the run lengths of its sorted characters."""

    def compute_entropy(chars: Column) -> Column:
        def add_run(acc: Column, end: Column) -> Column:
            prob = (end - acc["start"]) / F.size(chars)
            return F.struct(
                end.alias("start"), (acc["bits"] - prob * F.log2(prob)).alias("bits")
            )

        run_ends = F.transform(
            chars, lambda char, i: F.when(~char.eqNullSafe(F.get(chars, i + 1)), i + 1)
        )
        initial_value = F.struct(F.lit(0).alias("start"), F.lit(0.0).alias("bits"))
        return F.aggregate(F.array_compact(run_ends), initial_value, add_run)["bits"]

    return bind(
        F.sort_array(F.regexp_extract_all(text, F.lit("(?s)."), 0)), compute_entropy
    )


def _extract_suffixes() -> dict[str, Column]:
    """Extract the URL's TLD, domain (last two host labels) and file extension, each prefixed with its kind."""
    host = extract_host(F.col("url"))
    extension = F.regexp_extract(extract_path(F.col("url")), r"\.(\w{1,8})$", 1)
    values = (
        F.substring_index(host, ".", -1),
        F.substring_index(host, ".", -2),
        F.lower(extension),
    )
    return {
        kind: F.concat(F.lit(f"{kind}:"), value)
        for kind, value in zip(_SUFFIX_KINDS, values)
    }


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _feature_vector() -> Column:
    return array_to_vector(F.col("features")).alias("features")
