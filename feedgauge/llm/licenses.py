"""Which licence covers each file of a source tree, using only built-in functions.

Headers and licence files are compared with templates by the cosine of sparse TF-IDF vectors. A
file that names no licence itself inherits from the licence file in its nearest ancestor folder.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.documents import let, text_or_empty
from feedgauge.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from feedgauge.operators.lookup import lookup_join
from feedgauge.sources.local import create_local_dataframe
from feedgauge.storage.workspace import stash

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"
)
_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
# Word stems that mark a line as legal wording.
_LEGAL_STEMS = (
    *(
        "licens",
        "licenc",
        "copyright",
        "rights",
        "warrant",
        "permission",
        "permit",
        "distribut",
    ),
    *(
        "public domain",
        "free software",
        "conditions",
        "disclaimer",
        "endorse",
        "unencumbered",
    ),
)
# With ordinary lines emptied: three of them end a run, since a header may hold two in a row.
_RUN_END = r"\n{4,}"
_PARAGRAPH_END = r"\n{2,}"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.5
) -> DataFrame:
    """Per row of ``(doc_id, repository, path, text)``: its ``license`` and where that comes from.

    ``templates`` has ``license`` and ``text``, any number of wordings each. A file's lines of legal
    wording are compared together, wherever they stand. A licence file is also compared whole; any
    other file run by run and, if nothing matches, paragraph by paragraph. The best match counts,
    but "all rights reserved" yields to a licence in another run.

    ``basis`` is ``header``, ``license_file``, ``inherited`` or null, ``evidence_path`` is the file
    that was matched and ``similarity`` its cosine. Ties go to the smaller licence name, then path.

    A licence file that matches nothing gives ``NOASSERTION``, which is inherited too: unknown
    terms must not pass for those of a folder above. A file without a repository or a path is
    judged by its own text alone.
    """
    if templates is None:
        templates = create_local_dataframe(
            files.sparkSession, TEMPLATES, "license string, text string"
        )
    files = stash(_with_passages(files))
    passages = files.selectExpr("wording", "inline(passages)")
    closest = _match_templates(passages.select("text"), templates)
    matches = stash(closest.where(f"similarity >= {min_similarity}"))
    own = stash(_with_declared_licenses(files, _select_best_matches(passages, matches)))
    return (
        lookup_join(
            own, _resolve_folder_licenses(own), ["repository", "folder"], "left"
        )
        .withColumn("found", F.coalesce("own", "inherited"))
        .selectExpr(
            "doc_id",
            "repository",
            "path",
            "found.license",
            """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                    WHEN inherited IS NOT NULL THEN 'inherited' END AS basis""",
            "found.path AS evidence_path",
            "found.similarity",
        )
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Files with the ``passages`` to compare and, if there are any, their hash as ``wording``."""
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: F.struct(
            line.alias("line"), _has_legal_terms(line).alias("is_legal")
        ),
    )

    def passages(kept: Column) -> Column:
        pooled = F.array_join(kept, "\n")
        runs = F.array_append(F.split(pooled, _RUN_END), pooled)
        paragraphs = F.split(F.array_join(kept, "\n", ""), _PARAGRAPH_END)
        parts = F.concat(_as_passages(runs), _as_passages(paragraphs, is_fragment=True))
        # All of a licence file is legal wording, so one familiar clause must not name it.
        whole = _as_passages(F.array(pooled, text_or_empty()))
        return F.when(is_license_file, whole).otherwise(parts)

    return files.select(
        "doc_id",
        "repository",
        "path",
        is_license_file.alias("is_license_file"),
        let(let(lines, _extract_header_lines), passages).alias("passages"),
    ).withColumn(
        "wording", F.expr("IF(size(passages) > 0, unhex(md5(to_json(passages))), NULL)")
    )


def _as_passages(texts: Column, is_fragment: bool = False) -> Column:
    unwrapped = F.transform(
        texts, lambda text: F.trim(F.regexp_replace(text, r"\n+", " "))
    )
    return F.transform(
        F.array_distinct(F.array_remove(unwrapped, "")),
        lambda text: F.struct(
            text.alias("text"), F.lit(is_fragment).alias("is_fragment")
        ),
    )


def _has_legal_terms(line: Column) -> Column:
    return let(
        F.lower(line), lambda lower: reduce(or_, map(lower.contains, _LEGAL_STEMS))
    )


def _extract_header_lines(lines: Column) -> Column:
    """The legal lines, and any line between two of them or that plainly continues one.

    Other lines are emptied. Lines without a term, such as a bare comment mark, become null.
    """

    def kept(own: Column, at: Column) -> Column:
        before = F.get(lines, at - 1)
        after = F.get(lines, at + 1)
        is_continued = before.line.rlike(r"(?i)(,|version)\s*$")
        belongs = own.is_legal | before.is_legal & (after.is_legal | is_continued)
        return F.when(
            own.line.rlike(_TERM_PATTERN), F.when(belongs, own.line).otherwise("")
        )

    return F.transform(lines, kept)


def _match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Each ``passage`` hash with the ``license`` and ``similarity`` of its closest template."""
    templates = templates.select("license", "text").dropna().distinct()
    vectors = _build_unit_vectors(passages.unionByName(templates.select("text")))
    names = templates.selectExpr("unhex(md5(text)) AS passage", "license")
    postings = lookup_join(vectors, names, ["passage"]).selectExpr(
        "term", "passage AS template", "license", "weight AS template_weight"
    )
    return (
        lookup_join(vectors, postings, ["term"])
        .groupBy("passage", "template", "license")
        .agg(F.expr("round(sum(weight * template_weight), 6) AS similarity"))
        .groupBy("passage")
        .agg(
            F.expr("min_by(license, struct(-similarity, license)) AS license"),
            F.expr("max(similarity) AS similarity"),
        )
    )


def _build_unit_vectors(texts: DataFrame) -> DataFrame:
    """``(passage, term, weight)`` for each distinct text, so that copies do not sway weights."""
    distinct = stash(texts.distinct())
    terms = F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    counts = stash(
        distinct.select(F.expr("unhex(md5(text)) AS passage"), terms.alias("terms"))
        .selectExpr("passage", "explode(terms) AS term")
        .groupBy("passage", "term")
        .agg(F.expr("count(*) AS n_uses"))
    )
    rarity = f"1 + ln({distinct.count() + 1} / (count(*) + 1)) AS rarity"
    return stash(
        lookup_join(counts, counts.groupBy("term").agg(F.expr(rarity)), ["term"])
        .selectExpr("passage", "term", "(1 + ln(n_uses)) * rarity AS raw")
        .selectExpr(
            "passage",
            "term",
            "raw / sqrt(sum(raw * raw) OVER (PARTITION BY passage)) AS weight",
        )
    )


def _select_best_matches(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Each ``wording`` with the ``best`` match among its passages."""
    rank = f"""struct(is_fragment, license = '{RIGHTS_RESERVED}' AS grants_nothing,
                      -similarity AS closeness, license)"""
    hashed = passages.selectExpr(
        "wording", "is_fragment", "unhex(md5(text)) AS passage"
    )
    return (
        lookup_join(hashed, matches, ["passage"])
        .groupBy("wording")
        .agg(F.expr(f"min({rank}) AS best"))
    )


def _with_declared_licenses(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Files with their ``folder`` and ``own``: the licence that their own text names."""
    own = (
        f"struct(coalesce(best.license, '{UNRECOGNISED}') AS license, similarity, path)"
    )
    return (
        lookup_join(files.drop("passages"), matches, ["wording"], "left")
        .withColumn("similarity", -F.col("best.closeness"))
        .withColumn(
            "names", F.expr("filter(split(path, '/'), name -> name NOT IN ('', '.'))")
        )
        .selectExpr(
            "doc_id",
            "repository",
            "path",
            "is_license_file",
            "array_join(slice(names, 1, greatest(size(names) - 1, 0)), '/') AS folder",
            f"IF(best IS NOT NULL OR is_license_file, {own}, NULL) AS own",
        )
    )


def _resolve_folder_licenses(files: DataFrame) -> DataFrame:
    """What each folder has ``inherited``. Only distinct folders are expanded into ancestors."""
    closest = "min_by(own, struct(-coalesce(own.similarity, 0), own.license, path)) AS declared"
    declared = (
        files.where("is_license_file")
        .groupBy("repository", F.expr("folder AS ancestor"))
        .agg(F.expr(closest))
    )
    ancestors = (
        files.select("repository", "folder")
        .dropna()
        .distinct()
        .selectExpr("*", "explode(sequence(0, size(split(folder, '/')))) AS depth")
        .selectExpr("*", "substring_index(folder, '/', depth) AS ancestor")
    )
    return (
        lookup_join(ancestors, declared, ["repository", "ancestor"])
        .groupBy("repository", "folder")
        .agg(F.expr("max_by(declared, depth) AS inherited"))
    )
