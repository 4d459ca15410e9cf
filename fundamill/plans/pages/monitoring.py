"""Monitor the fetch log for frequently failing URLs and page layout drift."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.columns import bind, evaluate_once
from fundamill.functions.pages import SECTION_TABS, SECTIONS, STATEMENT_TABLE
from fundamill.operators import responses
from fundamill.operators.skew import with_group_aggregates
from fundamill.settings import AS_OF
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store

# A sketch tracking this many URLs has an error below 0.1 percent of a day's failures. A threshold
# of 0.75 percent therefore reports every URL above 1 percent and none below 0.5 percent.
_TRACKED_URLS = 2048
_REPORTED_SHARE = 0.0075

# A layout feature is considered new for this long after it is first seen.
NEW_LAYOUT_PERIOD = timedelta(days=14)
NO_LAYOUT = "no_layout"

# Layout features required for extraction.
_ANCHORS = [
    "div#top",
    "section#peers",
    *[f"section#{section}" for section in SECTIONS],
    *SECTION_TABS.values(),
    STATEMENT_TABLE,
    "thead",
    "tbody",
]


def approx_failing_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find URLs that account for at least one percent of a day's failed requests.

    Each task emits one fixed-size sketch per day, which avoids shuffling individual URLs.
    """
    log = Store(spark, data_dir, output_dir).read("responses")
    top_urls = F.expr(f"approx_top_k(url, {int(2 / _REPORTED_SHARE)}, {_TRACKED_URLS})")
    return (
        log.filter(~responses.is_ok())
        .groupBy(F.col("fetched_at").cast("date").alias("fetch_date"))
        .agg(F.count("*").alias("n_failures"), top_urls.alias("heaviest"))
        .select(
            "fetch_date",
            "n_failures",
            F.inline("heaviest").alias("url", "approx_count"),
        )
        .filter(F.col("approx_count") >= _REPORTED_SHARE * F.col("n_failures"))
        .select("fetch_date", "url", "n_failures", "approx_count")
    )


def extract_layout_features(html: Column) -> Column:
    """Return a page's sorted, distinct `tag#id`, `tag.class`, `thead` and `tbody` selectors.

    These layout features are independent of the company, its number of years and attribute quoting.
    """
    markup = F.regexp_replace(
        html, r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)", ""
    )
    tag_pattern = r"(?i)<[a-z]\w*+(?=[^>]*?\s(?:id|class)\s*=)[^>]*+>|<t(?:head|body)\b"
    tags = F.array_distinct(
        F.regexp_extract_all(F.coalesce(markup, F.lit("")), F.lit(tag_pattern), 0)
    )

    def extract_selectors(tag: Column) -> Column:
        tag_name = F.lower(F.regexp_extract(tag, r"\w+", 0))

        def build_selectors(attribute: str, prefix: str) -> Column:
            pattern = rf"""(?i)\s{attribute}\s*=\s*("[^"]*|'[^']*|[^\s>]*)"""
            value = F.regexp_extract(tag, pattern, 1)
            tokens = F.regexp_extract_all(value, F.lit(r"""[^\s"']+"""), 0)
            return F.transform(
                tokens, lambda token: F.concat(tag_name, F.lit(prefix), token)
            )

        table_tags = F.array_intersect(F.array(tag_name), F.lit(["thead", "tbody"]))
        return F.concat(
            build_selectors("id", "#"), build_selectors("class", "."), table_tags
        )

    return F.sort_array(
        F.array_distinct(F.flatten(F.transform(tags, extract_selectors)))
    )


def _layouts(pages: DataFrame) -> DataFrame:
    """Return one row per distinct `layout` of complete pages, plus a null-layout row for the rest."""
    features = F.when(
        F.col("body").rlike(r"(?i)</html\s*>"), extract_layout_features(F.col("body"))
    )
    # Error pages served with status 200 are not company pages, so they also get a null layout.
    layout = evaluate_once(
        bind(
            features,
            lambda selectors: F.when(
                F.arrays_overlap(selectors, F.lit(_ANCHORS)), selectors
            ),
        )
    )
    fetches = responses.with_body_results(
        responses.response_digests(pages),
        pages,
        lambda bodies: bodies.withColumn("layout", layout),
    )
    return fetches.groupBy("layout").agg(
        F.coalesce(F.md5(F.array_join("layout", " ")), F.lit(NO_LAYOUT)).alias(
            "layout_id"
        ),
        F.count("*").alias("n_pages"),
        F.count_distinct("url").alias("n_urls"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min("response_id").alias("example_response_id"),
    )


def _layout_drift(log: DataFrame, as_of: datetime) -> DataFrame:
    layouts = materialize(_layouts(responses.company_pages(log)))
    layout = F.col("layout")
    is_recent = F.col("first_seen") >= F.lit(str(as_of - NEW_LAYOUT_PERIOD)).cast(
        "timestamp_ntz"
    )
    features = layouts.select(
        "layout_id", "first_seen", F.explode(layout).alias("landmark")
    )
    new_features = (
        with_group_aggregates(
            features, ["landmark"], ["layout_id"], unseen_before=F.bool_and(is_recent)
        )
        .filter("unseen_before")
        .groupBy("layout_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("landmark")), " ").alias(
                "new_landmarks"
            )
        )
    )
    baseline = (
        layouts.dropna().agg(F.max_by(layout, F.struct("n_pages", layout))).scalar()
    )

    def format_difference(left: Column, right: Column) -> Column:
        return F.concat_ws(" ", F.array_except(left, right))

    drift = layouts.join(new_features, "layout_id", "left").select(
        *layouts.drop("layout").columns,
        F.col("new_landmarks").isNotNull().alias("is_new"),
        F.coalesce("new_landmarks", F.lit("")).alias("new_landmarks"),
        format_difference(layout, baseline).alias("added"),
        format_difference(baseline, layout).alias("removed"),
        format_difference(F.lit(_ANCHORS), layout).alias("missing_anchors"),
    )
    is_incomplete = (F.col("missing_anchors") != "") & (F.col("added") == "")
    return drift.withColumn(
        "is_damage", is_incomplete | (F.col("layout_id") == NO_LAYOUT)
    )


def page_layout_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Group all fetched pages by layout and flag recently introduced layouts.

    `is_new` marks layouts with features first seen in the last 14 days (`new_landmarks`), which
    indicates a site change. Each row also lists the features `added` and `removed` relative to the
    most common layout, and any `missing_anchors` required for extraction. Page validation does not
    detect changes that preserve those anchors.

    Malformed pages do not trigger an alert. `is_damage` marks layouts with missing anchors and no
    added features, and the single `no_layout` row for all truncated, empty and unrelated bodies.
    """
    return _layout_drift(Store(spark, data_dir, output_dir).read("responses"), as_of)


def preview_layout_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run `page_layout_drift` on the monitor's preview responses, which get redesigns early."""
    return _layout_drift(
        Store(spark, data_dir, output_dir).read("preview_responses"), as_of
    )
