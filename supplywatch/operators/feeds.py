"""Decoding landed API pages into typed rows.

A landed raw row holds one response page as JSON text. Pages landed twice are
identical rows and must count once; instead of shuffling the raw text to drop
them, every page gets a compact identity (``_page``) and the decoded records
are de-duplicated on (page identity, position in the page). The shuffle then
carries only the typed, pruned columns a query asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from supplywatch.functions.json import is_json_object
from supplywatch.functions.timestamps import iso_timestamp
from supplywatch.operators import schemas

_CORRUPT = "_corrupt_record"


def page_identity(raw: DataFrame) -> Column:
    """Equal for rows identical in every column, distinct otherwise (to 96 bits).

    Two independent non-cryptographic hashes of every column (xxHash64 and
    Murmur3) keep the key small however large the page is, at a fraction of
    the cost of a cryptographic digest. The hashes skip nulls, so the places
    of the nulls are hashed as well.
    """
    nulls = F.concat(*(F.isnull(c).cast("int").cast("string") for c in raw.columns))
    cols = [*(F.col(c) for c in raw.columns), nulls]
    return F.concat_ws(":", F.xxhash64(*cols).cast("string"), F.hash(*cols).cast("string"))


def _text_fields(kind: T.DataType) -> set[str]:
    """Names of all fields declared as text, at any depth."""
    if isinstance(kind, T.ArrayType):
        return _text_fields(kind.elementType)
    if not isinstance(kind, T.StructType):
        return set()
    own = {f.name for f in kind if f.dataType == T.StringType()}
    return own.union(*(_text_fields(f.dataType) for f in kind))


def _text_lists(kind: T.DataType) -> set[str]:
    """Names of all fields declared as a list of texts, at any depth."""
    if isinstance(kind, T.ArrayType):
        return _text_lists(kind.elementType)
    if not isinstance(kind, T.StructType):
        return set()
    own = {f.name for f in kind if isinstance(f.dataType, T.ArrayType) and f.dataType.elementType == T.StringType()}
    return own.union(*(_text_lists(f.dataType) for f in kind))


def _has_mistyped_text(body: Column, element: T.DataType) -> Column:
    """Whether a field that should hold text, or an item of a list of texts, starts like another JSON value.

    The possessive quantifiers keep the search from going back into texts it has already passed.
    """
    texts = "|".join(sorted(_text_fields(element)))
    found = body.rlike(rf'"(?:{texts})"\s*:\s*[^\s"n]')
    lists = "|".join(sorted(_text_lists(element)))
    if not lists:
        return found
    text_items = r'(?:(?:"(?:[^"\\]++|\\.)*+"|null)\s*+,?\s*+)*+'
    return found | body.rlike(rf'"(?:{lists})"\s*+:\s*+(?:[^\s\[n]|\[\s*+{text_items}[^\]\s"n])')


def _untyped_texts(kind: T.DataType) -> T.DataType:
    """The schema with texts as variants, which remember the JSON type."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped_texts(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_untyped_texts(kind.elementType))
    return T.VariantType() if kind == T.StringType() else kind


def _only_texts(value: Column, kind: T.DataType) -> Column:
    """A value read by :func:`_untyped_texts`, with NULL for texts that are numbers, objects or the like."""
    if isinstance(kind, T.StructType):
        fields = [_only_texts(value[f.name], f.dataType).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _only_texts(item, kind.elementType))
    if kind == T.StringType():
        return F.when(F.schema_of_variant(value) == F.lit("STRING"), value.cast("string"))
    return value


def _array_elements(raw: DataFrame, element: T.StructType) -> DataFrame:
    """One row per element of every page that is a JSON array, with page identity and position.

    The payload is parsed exactly once, but for two kinds of pages whose
    elements are parsed one by one: those with an element that is no object,
    which fails the whole parse (that element gives a row of nulls), and those
    with a text field that holds another JSON type, which the plain parse
    would turn into text (it gives NULL).
    An outer generator is used and empty
    or unparsable pages are dropped after it: a plain ``explode`` would make
    Spark infer a not-null filter on the parsed array and push it below the
    projection, parsing every payload a second time.
    """
    texts = F.from_json(F.col("raw_data"), T.ArrayType(T.StringType()))
    singly = F.transform(texts, lambda text: _only_texts(F.from_json(text, _untyped_texts(element)), element))
    mistyped = _has_mistyped_text(F.col("raw_data"), element)
    at_once = F.when(~mistyped, F.from_json(F.col("raw_data"), T.ArrayType(element)))
    parsed = raw.where(F.col("raw_data").rlike(r"^\s*\[")).select(
        *[c for c in raw.columns if c != "raw_data"],
        page_identity(raw).alias("_page"),
        F.coalesce(at_once, singly).alias("_items"),
    )
    keep = [c for c in raw.columns if c != "raw_data"]
    return parsed.select(*keep, "_page", F.posexplode_outer("_items").alias("_pos", "e")).where(
        F.col("_pos").isNotNull()
    )


def _distinct_elements(rows: DataFrame) -> DataFrame:
    """Drop elements of pages landed twice.

    Page identity and position determine every other column, so a plain
    ``distinct`` is the same as de-duplicating on those two, and it plans as
    a hash aggregate on grouping keys alone (no per-column buffers, no sort).
    """
    return rows.distinct().drop("_page", "_pos")


def _object_pages(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per page that is a valid JSON object, decoded as ``o`` (parsed once).

    A wrong-typed value marks the record corrupt but keeps the other fields,
    so only corrupt-marked records are checked again for being an object.
    Invalid pages become NULL inside the projection and are dropped after an
    outer generator, so no filter on the parsed value is pushed below the
    parse (which would parse every payload twice).
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    decoded = F.from_json(F.col("raw_data"), with_corrupt, {"columnNameOfCorruptRecord": _CORRUPT})
    parsed = raw.select(*raw.columns, page_identity(raw).alias("_page"), decoded.alias("_o"))
    valid = F.col(f"_o.{_CORRUPT}").isNull() | is_json_object(F.col("raw_data"))
    kept = parsed.select(
        *[c for c in raw.columns if c != "raw_data"],
        "_page",
        F.explode_outer(F.array(F.when(valid, F.col("_o")))).alias("o"),
    )
    return kept.where(F.col("o").isNotNull())


def parse_packages(raw: DataFrame) -> DataFrame:
    """Registry snapshot pages → one typed row per listed package.

    Identical landed rows count once; a package listed twice gives two rows.
    """
    return _distinct_elements(package_elements(raw))


def package_elements(raw: DataFrame) -> DataFrame:
    """Typed package rows with their page identity and position, before de-duplication."""
    e = _array_elements(raw, schemas.PACKAGE)
    rows = e.select(
        "_page",
        "_pos",
        "fetched_at",
        F.col("e.id").alias("package_id"),
        F.col("e.name").alias("name"),
        F.col("e.description").alias("description"),
        F.col("e.version").alias("version"),
        F.col("e.publisher.id").alias("publisher_id"),
        F.col("e.publisher.name").alias("publisher_name"),
        F.col("e.publisher.verified").alias("is_verified"),
        F.col("e.downloads").alias("downloads"),
        F.col("e.stars").alias("stars"),
        F.col("e.license").alias("license"),
        F.col("e.repository").alias("repository_url"),
        F.col("e.keywords").alias("keywords"),
        F.col("e._is_suspicious").alias("source_flagged_suspicious"),
        iso_timestamp(F.col("e.created_at")).alias("created_at"),
        iso_timestamp(F.col("e.updated_at")).alias("updated_at"),
    )
    return rows


def parse_cve_fetches(raw: DataFrame) -> DataFrame:
    """CVE feed pages → one row per vulnerability per fetch (pages landed twice count once)."""
    return _distinct_elements(_cve_elements(raw))


def cve_appearances(raw: DataFrame) -> DataFrame:
    """Every vulnerability of every CVE page as stored, copies included.

    For steps that keep one row per CVE anyway, where copies of a page can
    never change the result, this skips the de-duplication shuffle.
    """
    return _cve_elements(raw).drop("_page", "_pos")


def _cve_elements(raw: DataFrame) -> DataFrame:
    """Decoded vulnerabilities with page identity and position.

    Keeps the first English description, the first v3.1 and v2 metric and the
    reference URLs. Pages without a ``vulnerabilities`` array give nothing.
    """
    pages = _object_pages(raw, schemas.CVE_PAGE)
    items = pages.select(
        "_page",
        "fetched_at",
        F.coalesce(F.col("o.startIndex"), F.lit(0)).alias("_start"),
        F.posexplode_outer(F.col("o.vulnerabilities")).alias("_pos", "v"),
    ).where(F.col("_pos").isNotNull())
    cve = F.col("v.cve")
    english = F.get(F.filter(cve["descriptions"], lambda d: d["lang"] == F.lit("en")), 0)
    v31 = F.get(cve["metrics"]["cvssMetricV31"], 0)["cvssData"]
    v2 = F.get(cve["metrics"]["cvssMetricV2"], 0)["cvssData"]
    rows = items.select(
        "_page",
        "_pos",
        "fetched_at",
        (F.col("_start") + F.col("_pos")).cast("int").alias("entry_index"),
        cve["id"].alias("cve_id"),
        english["value"].alias("description"),
        cve["vulnStatus"].alias("status"),
        iso_timestamp(cve["published"]).alias("published_date"),
        iso_timestamp(cve["lastModified"]).alias("last_modified"),
        v31["baseScore"].alias("v31_score"),
        v31["baseSeverity"].alias("v31_severity"),
        v31["vectorString"].alias("cvss_v3_vector"),
        v2["baseScore"].alias("v2_score"),
        F.transform(cve["references"], lambda r: r["url"]).alias("reference_urls"),
    )
    return rows


def parse_repo_snapshots(raw: DataFrame) -> DataFrame:
    """Repository responses → one typed row per fetch; watchers are the subscriber count."""
    pages = _object_pages(raw, schemas.REPOSITORY)
    rows = pages.select(
        "_page",
        F.col("o.full_name").alias("repo_name"),
        F.col("o.stargazers_count").alias("stars"),
        F.col("o.forks_count").alias("forks"),
        F.col("o.open_issues_count").alias("open_issues"),
        F.col("o.subscribers_count").alias("watchers"),
        F.col("o.size").alias("repo_size_kb"),
        F.col("o.language").alias("primary_language"),
        iso_timestamp(F.col("o.created_at")).alias("repo_created_at"),
        iso_timestamp(F.col("o.pushed_at")).alias("last_push_at"),
        F.col("fetched_at").alias("snapshot_at"),
        F.col("ingestion_date").alias("snapshot_date"),
    )
    return rows.distinct().drop("_page")


def extract_repo_metrics(raw: DataFrame) -> DataFrame:
    """Repository metrics by JSON path extraction, without a declared schema.

    Invalid JSON keeps its row with NULL values; counts that are not integers
    become NULL. No deltas and no creation or push times.
    """
    def path_int(p: str) -> Column:
        return F.get_json_object(F.col("raw_data"), p).try_cast("int")

    rows = raw.select(
        page_identity(raw).alias("_page"),
        F.get_json_object(F.col("raw_data"), "$.full_name").alias("repo_name"),
        path_int("$.stargazers_count").alias("stars"),
        path_int("$.forks_count").alias("forks"),
        path_int("$.open_issues_count").alias("open_issues"),
        path_int("$.subscribers_count").alias("watchers"),
        path_int("$.size").alias("repo_size_kb"),
        F.get_json_object(F.col("raw_data"), "$.language").alias("primary_language"),
        F.col("fetched_at").alias("snapshot_at"),
        F.col("ingestion_date").alias("snapshot_date"),
    )
    return rows.distinct().drop("_page")


def repo_name_from_url(url: Column) -> Column:
    """The last two path segments of a repository URL, ``owner/name``."""
    parts = F.split(F.regexp_replace(url, "/+$", ""), "/")
    return F.when(url.isNotNull(), F.array_join(F.slice(parts, -2, 2), "/"))


def _keep_newest(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """One row per non-NULL key: the first by ``order`` (a top-1 per key window)."""
    w = Window.partitionBy(key).orderBy(*order)
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def issue_appearances(raw: DataFrame) -> DataFrame:
    """Every issue element of every issue page, typed, with the page's fetch time."""
    e = _array_elements(raw, schemas.ISSUE)
    return e.select(
        "fetched_at",
        F.col("e.id").alias("issue_id"),
        repo_name_from_url(F.col("e.repository_url")).alias("repo_name"),
        F.col("e.number").alias("issue_number"),
        F.col("e.title").alias("title"),
        F.col("e.state").alias("state"),
        F.col("e.body").alias("body"),
        F.col("e.user.login").alias("author"),
        F.col("e.comments").alias("comment_count"),
        iso_timestamp(F.col("e.created_at")).alias("created_at"),
        iso_timestamp(F.col("e.updated_at")).alias("updated_at"),
        iso_timestamp(F.col("e.closed_at")).alias("closed_at"),
        F.transform(F.col("e.labels"), lambda l: l["name"]).alias("labels"),
        F.col("e.pull_request.url").isNotNull().alias("is_pull_request"),
    )


ISSUE_COLUMNS = [
    "issue_id", "repo_name", "issue_number", "title", "state", "body", "author", "comment_count",
    "created_at", "updated_at", "closed_at", "labels", "is_pull_request",
]


def newest_issue_states(appearances: DataFrame) -> DataFrame:
    """One row per issue id: from the newest fetch, then the newest update."""
    newest = _keep_newest(
        appearances,
        "issue_id",
        F.col("fetched_at").desc(),
        F.col("updated_at").desc_nulls_last(),
    )
    return newest.select(*ISSUE_COLUMNS)


def parse_issues(raw: DataFrame) -> DataFrame:
    """Issue pages → one typed row per issue id, from its newest appearance."""
    return newest_issue_states(issue_appearances(raw))


RELEASE_COLUMNS = [
    "release_id", "tag", "name", "release_notes", "is_draft", "is_prerelease", "author",
    "created_at", "published_at",
]


def parse_releases(raw: DataFrame) -> DataFrame:
    """Release pages → one typed row per release id, from its newest fetch."""
    e = _array_elements(raw, schemas.RELEASE)
    rows = e.select(
        "fetched_at",
        F.col("e.id").alias("release_id"),
        F.col("e.tag_name").alias("tag"),
        F.col("e.name").alias("name"),
        F.col("e.body").alias("release_notes"),
        F.col("e.draft").alias("is_draft"),
        F.col("e.prerelease").alias("is_prerelease"),
        F.col("e.author.login").alias("author"),
        iso_timestamp(F.col("e.created_at")).alias("created_at"),
        iso_timestamp(F.col("e.published_at")).alias("published_at"),
    )
    return _keep_newest(rows, "release_id", F.col("fetched_at").desc()).select(*RELEASE_COLUMNS)


def parse_contributors(raw: DataFrame) -> DataFrame:
    """Contributor pages → one row per listed login and fetch."""
    e = _array_elements(raw, schemas.CONTRIBUTOR)
    rows = e.select(
        "_page", "_pos", "fetched_at",
        F.col("e.login").alias("login"),
        F.col("e.contributions").alias("contributions"),
    )
    return _distinct_elements(rows)
