"""Cohort selection: one institution's papers in one field, over a range of years.

A cohort is a one-column DataFrame of distinct ``paperid``. It is applied to
other tables with semi-joins, so repeated ids never multiply rows. Institution
and field ids are small parameters looked up from the reference lists; they
are passed to the scans as literals so that Parquet filters push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.ordering import first_per_key
from citeweave.sources.tables import ORDER_COLS

EXTRACT_COLUMNS = ["paperid", "year", "date", "cited_by_count", "reference_count",
                   "citation_count", "patent_count"]


def resolve_institution(affiliations: DataFrame, pattern: str) -> DataFrame:
    """Every affiliations row whose ``ror`` contains a match of ``pattern``.

    Matching ignores letter case (Java regular expressions); a null ror never
    matches. All columns are kept.
    """
    return affiliations.where(F.col("ror").isNotNull() & F.col("ror").rlike(f"(?i){pattern}"))


def lookup_institution_id(affiliations: DataFrame, name: str | None = None,
                          ror_pattern: str | None = None) -> int:
    """The single institution id selected by display name and/or ROR pattern.

    Raises ``ValueError`` unless exactly one row is selected. Reads at most two
    rows of the (small, fixed-size) institution list to the driver.
    """
    rows = affiliations
    if ror_pattern is not None:
        rows = resolve_institution(rows, ror_pattern)
    if name is not None:
        rows = rows.where(F.col("display_name") == name)
    found = [r[0] for r in rows.select("institution_id").limit(2).collect()]
    if len(found) != 1:
        raise ValueError(
            f"Expected exactly one institution for name={name!r}, ror={ror_pattern!r}; "
            f"found {'none' if not found else 'several'}")
    return int(found[0])


def lookup_field_id(field_catalog: DataFrame, name: str) -> int:
    """The field id whose display name equals ``name`` (exactly one must exist)."""
    found = [r[0] for r in field_catalog.where(F.col("display_name") == name)
             .select("fieldid").limit(2).collect()]
    if len(found) != 1:
        raise ValueError(f"Expected exactly one field named {name!r}")
    return int(found[0])


def institution_papers(paa: DataFrame, institution_id: int) -> DataFrame:
    """Distinct papers with at least one authorship row at the institution."""
    return (paa.where(F.col("institutionid") == F.lit(institution_id))
            .select("paperid").distinct())


def field_cohort(paa: DataFrame, paperfields: DataFrame, institution_id: int,
                 field_id: int) -> DataFrame:
    """cohort(I, F): distinct papers of institution I tagged with field F."""
    tagged = paperfields.where(F.col("fieldid") == F.lit(field_id)).select("paperid")
    return institution_papers(paa, institution_id).join(tagged, "paperid", "left_semi")


def restrict(df: DataFrame, ids: DataFrame, key: str = "paperid",
             ids_key: str = "paperid") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the id list (a semi-join).

    The id side keeps its own column name, so restricting two columns by the
    same id list gives identical plans and Spark reuses one exchange for both.
    """
    if key == ids_key:
        return df.join(ids.select(ids_key), key, "left_semi")
    right = ids.select(ids_key)
    return df.join(right, df[key] == right[ids_key], "left_semi")


def year_between(col: str, start: int | None, end: int | None):
    """Inclusive optional year bounds; any bound drops null years."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= start)
    if end is not None:
        cond = cond & (F.col(col) <= end)
    return cond


def cohort_papers(papers: DataFrame, cohort: DataFrame, start_year: int,
                  end_year: int | None = None) -> DataFrame:
    """The year-bounded extract: every non-retracted cohort papers row from ``start_year``.

    Repeated papers rows each give a row; a null ``is_retracted`` is dropped.
    """
    rows = papers.where(year_between("year", start_year, end_year)
                        & (F.col("is_retracted") == F.lit(False)))
    return restrict(rows, cohort).select(*EXTRACT_COLUMNS)


def first_paper_rows(papers_ordered: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per paper: its first papers row in file order.

    ``papers_ordered`` must carry the file-order columns. When ``ids`` is given
    the table is restricted first, so only those papers are shuffled.
    """
    rows = papers_ordered if ids is None else restrict(papers_ordered, ids)
    return first_per_key(rows, ["paperid"], list(ORDER_COLS)).drop(*ORDER_COLS)


def papers_per_year(rows: DataFrame, year_col: str = "year") -> DataFrame:
    """Rows per non-null year, sorted by year."""
    return (rows.where(F.col(year_col).isNotNull()).groupBy(year_col)
            .agg(F.count(F.lit(1)).alias("paper_count")).orderBy(year_col))
