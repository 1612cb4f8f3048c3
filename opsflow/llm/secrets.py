"""Finding credentials, and telling live ones from copied examples by who else has them.

A key from a tutorial turns up under many owners. A leaked one belongs to a single owner, however
many of that owner's repositories hold it. Everything here is built-in functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm.documents import select_keyed_texts, flatten_row_struct, join_findings
from opsflow.operators.ordering import preceding_rows_window
from opsflow.operators.relational import compute_once, skew_join
from opsflow.scratch import Workspace


class Detector(NamedTuple):
    """A kind of candidate. Its secret is `group` of `pattern`, and must end where the match ends.

    A `tentative` kind is too vague to stand alone, and is reported only where it is judged live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    # The prefixes that code hosts, chat and payment services publish for their tokens.
    Detector(
        "prefixed",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    # A long run that mixes upper case, lower case and digits.
    Detector(
        "opaque",
        r"\b(?=\w{24})(?=\w*[A-Z])(?=\w*[a-z])(?=(?:[A-Za-z_]*+[0-9]){3})\w+",
        tentative=True,
    ),
)
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{5}|123456|abcdef"
MIN_DISTINCT_CHARACTERS = 6
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5


def scan_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Every row of `docs` with the array `secrets`, ordered by start and then by detector.

    A secret has `start` and `end` (code points from 0, end exclusive), `kind`, the SHA-256
    `secret_hash` of its value, the `n_repositories` and `n_owners` that hold that value anywhere in
    the corpus, the `match_start` of the whole match, such as the name that it is assigned to, and
    the first `verdict` that applies:

    - `example`: held by at least `example_owners` owners in `example_repositories` repositories;
    - `placeholder`: only digits, hardly any different characters, or a word such as "dummy";
    - `live`: held by one owner;
    - `shared`: held by several.

    `repository` and `owner` name columns; null is one more repository or owner. Matches of one kind
    are leftmost and do not overlap, but those of different kinds may. Null and empty texts have no
    secrets. Repeated rows count once. The values themselves are never shuffled or stored.
    """
    texts = select_keyed_texts(
        docs, F.col(repository).alias("repository"), F.col(owner).alias("owner")
    )
    matches = Workspace(docs.sparkSession, "secrets").store(
        _find_matches(texts, detectors)
    )
    widely_copied = (F.col("n_owners") >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = (
        F.when(widely_copied, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    fields = [
        "end",
        "kind",
        "secret_hash",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    ]
    in_order = F.sort_array(F.collect_list(F.struct("start", "detector", *fields)))
    findings = (
        skew_join(
            _add_match_offsets(matches),
            _count_owners_and_repositories(matches),
            ["secret_hash"],
        )
        .withColumn("verdict", verdict)
        .filter("NOT tentative OR verdict = 'live'")
        .groupBy("doc")
        .agg(
            F.transform(in_order, lambda secret: secret.dropFields("detector")).alias(
                "secrets"
            )
        )
    )
    return flatten_row_struct(
        join_findings(docs, findings), secrets=F.coalesce("secrets", F.array())
    )


def _find_matches(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """One row per match, with its `advance`: how far past the previous one of its kind it ends."""
    found = compute_once(
        texts,
        **{
            f"values_{number}": F.regexp_extract_all("text", F.lit(d.pattern), d.group)
            for number, d in enumerate(detectors)
        },
    )
    per_kind = [
        _extract_detector_matches(number, detector)
        for number, detector in enumerate(detectors)
    ]
    value = F.col("value")
    looks_live = (
        ~value.rlike(PLACEHOLDER_PATTERN)
        & value.rlike("[^0-9]")
        & (F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS)
    )
    return (
        found.select("doc", "repository", "owner", F.inline(F.concat(*per_kind)))
        .withColumn("length", F.length(value))
        .withColumn(
            "secret_hash", F.expr("IF(length >= min_length, sha2(value, 256), NULL)")
        )
        .withColumn("looks_live", looks_live)
        .drop("value", "min_length")
    )


def _extract_detector_matches(number: int, detector: Detector) -> Column:
    """The matches of one detector. Texts without any, which are most, are searched only once."""
    values = F.col(f"values_{number}")
    pieces = F.arrays_zip(
        values.alias("value"),
        F.regexp_extract_all("text", F.lit(detector.pattern), 0).alias("match"),
        F.slice(F.split("text", detector.pattern), 1, F.size(values)).alias("gap"),
    )
    described = F.transform(
        pieces,
        lambda piece, match_no: F.struct(
            F.lit(number).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.min_length).alias("min_length"),
            F.lit(detector.tentative).alias("tentative"),
            match_no.alias("match_no"),
            piece["value"].alias("value"),
            F.length(piece["match"]).alias("match_length"),
            (F.length(piece["gap"]) + F.length(piece["match"])).alias("advance"),
        ),
    )
    return F.when(F.size(values) > 0, described).otherwise(F.array())


def _add_match_offsets(matches: DataFrame) -> DataFrame:
    """The matches that are long enough, with `start` and `end`. A window spans one document."""
    so_far = preceding_rows_window(
        ["doc", "detector"], ["match_no"], including_current=True
    )
    return (
        matches.drop("repository", "owner")
        .distinct()
        .withColumn("end", F.sum("advance").over(so_far))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter("secret_hash IS NOT NULL")
    )


def _count_owners_and_repositories(matches: DataFrame) -> DataFrame:
    """Exact distinct counts, in steps that each shrink a popular value before they shuffle it."""
    holders = matches.filter("secret_hash IS NOT NULL").select(
        "secret_hash", "owner", "repository"
    )
    return (
        holders.distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
