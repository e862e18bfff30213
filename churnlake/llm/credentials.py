"""Scan text for secrets and link the parts of multi-part credentials.

Some patterns identify a secret on their own. Usernames, long random strings and addresses are only
weak candidates: most are harmless, but an identifier or endpoint near a secret forms a usable
credential. These are found with an interval join within each scope (a paragraph or config file
section). Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.tables import select_id_and_text, stored
from churnlake.operators.joins import join_null_safe

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Detects one kind of credential part using the leftmost, non-overlapping matches of a Java regex.

    The span is capture group ``group``, which must end where the match ends. Spans are dropped if they
    are shorter than ``min_chars`` or fail any pattern in ``requires``. With ``whole_match``, validation
    and linking still use the group, but the reported finding begins at the start of the full match.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    requires: tuple[str, ...] = ()
    is_weak: bool = False
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
    Detector(
        "random",
        SECRET,
        "[A-Za-z0-9+/_-]{32,}={0,2}",
        requires=("[A-Z]", "[a-z]", "[0-9]"),
        is_weak=True,
    ),
    Detector(
        "key",
        SECRET,
        rf"(?i)(?:key|pwd|pass|auth){_ASSIGNMENT_PATTERN}([^\s\"',;]+)",
        1,
        8,
        ("[0-9]",),
        is_weak=True,
    ),
    Detector(
        "url_password", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", 1, is_weak=True
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:name)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        group=1,
        is_weak=True,
    ),
    Detector(
        "url", ENDPOINT, r"://(?:[^\s/@]*+@)?([\w.-]*\w(?::[0-9]+)?)", 1, is_weak=True
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w++://)([\w.-]*\w(?::[0-9]+)?)",
        group=1,
        is_weak=True,
    ),
)

# A blank line or a [section] header.
_SCOPE_END = r"\n[ \t\r]*+(?:\n|\[[^\]\n]*+\])"
_DOCUMENT_KEYS = ["id", "text_hash"]


def find_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``findings``, an array of structs of ``kind``, ``start``, ``end`` and ``linked``.

    Offsets are zero-based code points with an exclusive end. Findings are sorted by start, then by
    detector. A part is linked if a complementary part starts anywhere in the same scope: secrets link
    to identifiers or endpoints, and vice versa. If set, ``reach`` is the maximum number of characters
    between the two spans.
    Weak parts are reported only if linked and not contained in a strong part. Null text is treated as
    empty, and each row gets the findings for its own text, even if its id is null or duplicated.
    """
    texts = select_id_and_text(documents, id_column, text_column).withColumn(
        "text_hash", F.xxhash64("text")
    )
    reported = _link_parts(
        stored(_find_credential_parts(texts, detectors)), reach
    ).filter(F.col("linked") | ~F.col("is_weak"))
    start = (F.col("start") - F.col("lead")).alias("start")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(start, "detector", "kind", "end", "linked"))
    )
    fields = ("kind", "start", "end", "linked")
    findings = F.transform(
        sorted_parts,
        lambda part: F.struct(*(part[name].alias(name) for name in fields)),
    )
    per_document = reported.groupBy(*_DOCUMENT_KEYS).agg(findings.alias("findings"))
    return join_null_safe(
        texts.drop("text"), per_document, _DOCUMENT_KEYS, "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def _find_credential_parts(
    texts: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return the matches that pass their detector's checks, with their offsets and ``scope`` index."""
    detector_index = F.col("detector")
    span = F.col("span")
    candidates = texts.filter(
        F.greatest(F.lit(False), *(F.col("text").rlike(d.pattern) for d in detectors))
    )
    matches = _find_match_spans(
        candidates, [*((d.pattern, d.group) for d in detectors), (_SCOPE_END, 0)]
    )
    classification = F.coalesce(
        *(
            F.when(detector_index == i, _classify_span(d, span))
            for i, d in enumerate(detectors)
        )
    )
    parts = matches.select("*", classification.alias("part")).select(
        *_DOCUMENT_KEYS,
        "detector",
        "part.*",
        (F.col("end") - F.length(span)).alias("start"),
        "end",
    )
    window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    strong_end = F.max(F.when(~F.col("is_weak"), F.col("end")).otherwise(0)).over(
        window
    )
    scoped = parts.withColumns(
        {
            "scope": F.count_if(detector_index == len(detectors)).over(window),
            "strong_end": strong_end,
        }
    )
    is_covered = F.col("is_weak") & (F.col("end") <= F.col("strong_end"))
    return scoped.filter(F.col("kind").isNotNull() & ~is_covered).drop("strong_end")


def _find_match_spans(
    texts: DataFrame, patterns: Sequence[tuple[str, int]]
) -> DataFrame:
    """Return each match's captured ``span``, its ``end`` offset, and the pattern index as ``detector``.

    Spark does not return the offsets of all matches. The matches and the gaps between them cover the
    whole text, so the offsets are computed as a running sum of their lengths.
    """
    match_arrays = [
        F.arrays_zip(
            F.transform(F.split("text", pattern), F.length).alias("gap"),
            F.transform(
                F.regexp_extract_all("text", F.lit(pattern), 0), F.length
            ).alias("match"),
            F.regexp_extract_all("text", F.lit(pattern), group).alias("span"),
        )
        for pattern, group in patterns
    ]
    matches = (
        texts.select(
            *_DOCUMENT_KEYS,
            F.posexplode(F.array(*match_arrays)).alias("detector", "tiles"),
        )
        .select(
            *_DOCUMENT_KEYS, "detector", F.posexplode("tiles").alias("index", "tile")
        )
        .select(*_DOCUMENT_KEYS, "detector", "index", "tile.*")
        .filter(F.col("match").isNotNull())
        .distinct()
    )
    window = Window.partitionBy(*_DOCUMENT_KEYS, "detector").orderBy("index")
    return matches.withColumn("end", F.sum(F.col("gap") + F.col("match")).over(window))


def _classify_span(detector: Detector, span: Column) -> Column:
    """Return a span's classification and ``lead`` (the length of the reported prefix), or null if a check fails."""
    is_valid = F.least(
        F.lit(True),
        F.length(span) >= detector.min_chars,
        *map(span.rlike, detector.requires),
    )
    fields = (
        F.lit(getattr(detector, name)).alias(name)
        for name in ("kind", "role", "is_weak")
    )
    prefix_length = (
        F.col("match") - F.length(span) if detector.whole_match else F.lit(0)
    )
    return F.when(is_valid, F.struct(*fields, prefix_length.alias("lead")))


def _link_parts(parts: DataFrame, reach: int | None) -> DataFrame:
    """Add ``linked`` using forward and backward windows per scope, an interval join that never materializes pairs.

    Only the maximum end of preceding complementary parts and the minimum start of following ones are needed.
    """
    scope_window = Window.partitionBy(*_DOCUMENT_KEYS, "scope")
    is_secret = F.col("role") == SECRET
    start, end = F.col("start"), F.col("end")

    def get_nearest_gap(is_target: Column) -> Column:
        previous_end = F.max(F.when(is_target, end)).over(scope_window.orderBy(start))
        next_start = F.min(F.when(is_target, start)).over(
            scope_window.orderBy(start.desc())
        )
        return F.least(start - previous_end, next_start - end)

    gap = F.when(is_secret, get_nearest_gap(~is_secret)).otherwise(
        get_nearest_gap(is_secret)
    )
    return parts.withColumn(
        "linked", gap.isNotNull() if reach is None else (gap <= reach).eqNullSafe(True)
    )
