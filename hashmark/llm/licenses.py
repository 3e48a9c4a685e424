"""Detect the licence of each file in a source tree, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline_outer,
    lit,
    log,
    lower,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    when,
)

from hashmark.llm.corpus import drop_null_ids, materialize, sanitize_text
from hashmark.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hashmark.operators.joins import join_dimension

MIN_COSINE = 0.5

# Conventional names of a file that declares the licence for its directory.
_LICENSE_FILE = r"(?i)(^|[/\\])((un)?licen[cs]e|copying|copyright)([-_][^/\\.]*(\.\d+)*)?(\.(txt|md|rst))?$"
# Lowercase keywords that mark a line as part of a licence notice.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "creative commons",
)
_COPYRIGHT_LINE = r"(?md)^[^\w\n]*(copyright\s*(\(c\)|©|\d{4})|©|\(c\)\s*\d{4})[^\n.]*"
_SPDX_TAG = (
    r"(?i)SPDX-License-Identifier:[ \t]*([\w.+()-]+(?: (?:OR|AND|WITH) [\w.+()-]+)*+)"
)


def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the licence of each ``(doc_id, path, text)`` file, falling back to its directory's.

    Candidate notices are the lines and paragraphs, anywhere in a file, that contain a licence
    keyword, plus the full text of a licence file. Each is scored against the ``(licence, text)``
    templates by cosine similarity of unigram and bigram TF-IDF vectors, using a join on shared
    terms. The best match scoring at least ``min_cosine`` is selected, except that an SPDX tag takes
    precedence over any template, and any licence grant over "all rights reserved". A file without a
    match inherits from the nearest ancestor directory with a recognised licence file.

    Returns one row per distinct ``doc_id`` and ``path``, with ``license``, its ``cosine``, its
    ``origin`` (``header``, ``license_file`` or ``inherited``), and ``license_doc_id``, the file
    that declares it. All four are null if no licence is found.

    A file with null or empty text can only inherit; one with a null path never does. Ties are broken
    by licence name, then by lowest id. Rows with a null id and all other columns are dropped.
    """
    segments = F.filter(split("path", r"[/\\]"), lambda name: ~name.isin("", "."))
    files = drop_null_ids(files).select(
        col("doc_id").cast("long"),
        col("path").cast("string"),
        sanitize_text().alias("text"),
        col("path").rlike(_LICENSE_FILE).eqNullSafe(True).alias("is_license_file"),
        F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias("directory"),
    )
    files = files.withColumn(
        "file", struct("doc_id", "path", "is_license_file", "directory")
    )
    declared = materialize(
        _detect_declared_licenses(
            files, _build_template_index(files.sparkSession, templates), min_cosine
        )
    )

    distinct_files = files.select("file").distinct()
    inherited = _resolve_inherited_licenses(
        files.select("directory").distinct(), declared
    )
    file_licenses = distinct_files.join(declared, "file", "left").select(
        "file.*", col("found").alias("own")
    )
    origin = (
        "CASE WHEN own IS NOT NULL THEN if(is_license_file, 'license_file', 'header')"
    )
    return join_dimension(file_licenses, inherited, ["directory"]).selectExpr(
        "doc_id",
        "path",
        "coalesce(own, found).license AS license",
        "coalesce(own, found).cosine AS cosine",
        f"{origin} WHEN found IS NOT NULL THEN 'inherited' END AS origin",
        "coalesce(own, found).doc_id AS license_doc_id",
    )


def _with_terms(notices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sublinear term frequencies for the unigrams and bigrams of a lowercase ``notice``."""
    normalized = regexp_replace(
        regexp_replace("notice", _COPYRIGHT_LINE, ""), "licence", "license"
    )
    words = regexp_extract_all(normalized, lit(r"\d++(?:\.\d++)*+|[\p{L}\d]++"), 0)
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, next) -> word || ' ' || next)"
    return (
        notices.select(*keys, words.alias("words"))
        .selectExpr(*keys, f"explode(words || array_compact({bigrams})) AS term")
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("frequency"))
    )


def _inverse_document_frequency(doc_frequency: Column, templates: Column) -> Column:
    return 1 + log((1 + templates) / (1 + doc_frequency))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index with each term's ``idf`` and ``postings`` of normalised weights."""
    template_array = array(
        *(array(lit(name), lit(text.lower())) for name, text in templates)
    )
    notices = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "pair")
    )
    terms = _with_terms(
        notices.selectExpr(
            "template", "pair[0] AS license", "pair[1] AS notice"
        ).coalesce(1),
        ["template", "license"],
    )
    doc_frequency = count("*").over(Window.partitionBy("term"))
    weight = col("frequency") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        terms.withColumn(
            "idf", _inverse_document_frequency(doc_frequency, lit(len(templates)))
        )
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("postings"))
    )


def _has_license_keyword(text: Column) -> Column:
    return greatest(*(text.contains(keyword) for keyword in _LICENSE_KEYWORDS))


def _detect_declared_licenses(
    files: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each ``file`` that declares a licence, with its best match in ``found``."""
    candidates = files.withColumn("lower", lower("text")).filter(
        col("is_license_file") | _has_license_keyword(col("lower"))
    )
    passages = concat(split("lower", "\n"), split("lower", r"\n[^\p{L}\d\n]*+\n"))
    full_text = array_compact(array(when(col("is_license_file"), col("lower"))))
    notices = candidates.select(
        "file",
        nullif(regexp_extract("text", _SPDX_TAG, 1), lit("")).alias("tag"),
        posexplode(
            array_union(F.filter(passages, _has_license_keyword), full_text)
        ).alias("number", "notice"),
    )
    # All aggregations share one shuffle. Pin its partition count, as notices explode into many terms.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["file", "tag", "number"]
    term_frequencies = _with_terms(notices.repartition(num_partitions, "file"), keys)
    # Safe to broadcast: the index size depends only on the templates.
    terms = term_frequencies.join(broadcast(index), "term", "left")
    # Out-of-vocabulary terms, such as names, do not identify a licence, so they get the minimum IDF.
    weight = col("frequency") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
    similarities = (
        terms.withColumn("unit", weight / norm)
        .select(*keys, "unit", inline_outer("postings"))
        .groupBy(*keys, "template", "license")
        .agg(F.round(F.sum(col("unit") * col("weight")), 6).alias("cosine"))
    )
    matches = similarities.filter(
        col("tag").isNotNull() | (col("cosine") >= min_cosine)
    ).selectExpr(
        "file",
        "struct(coalesce(tag, license) AS license, if(tag IS NULL, cosine, 1) AS cosine,"
        " file.doc_id AS doc_id) AS found",
    )
    return matches.groupBy("file").agg(_best_match())


def _best_match(*leading_keys: Column) -> Column:
    license_name = col("found.license")
    order = [
        *leading_keys,
        license_name == ALL_RIGHTS_RESERVED,
        -col("found.cosine"),
        license_name,
        "found.doc_id",
    ]
    return min_by("found", struct(*order)).alias("found")


def _resolve_inherited_licenses(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """Resolve a licence per ``directory`` from its own or its nearest ancestor's licence files."""
    directory_licenses = (
        declared.filter("file.is_license_file")
        .groupBy(col("file.directory").alias("ancestor"))
        .agg(_best_match())
    )
    ancestors = directories.filter("directory IS NOT NULL").selectExpr(
        "directory",
        "explode(transform(sequence(0, size(directory)), n -> slice(directory, 1, n))) AS ancestor",
    )
    matches = join_dimension(ancestors, directory_licenses, ["ancestor"], "inner")
    return matches.groupBy("directory").agg(_best_match(-size("ancestor")))
