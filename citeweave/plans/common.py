"""Shared pieces of the jobs: the cohort parameters and how they are resolved.

A job reads its tables from a data folder, resolves the cohort's institution
and field ids from the two reference lists (a lookup of one id each), and
builds its plan from the operators. Output folders default to a fresh folder
under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import cohort as C
from citeweave.session import output_dir
from citeweave.sources.tables import Tables


@dataclass(frozen=True)
class CohortSpec:
    """Which cohort a job studies: an institution and a field.

    ``ror`` optionally narrows the institution lookup to rows whose ROR
    matches the pattern (ignoring case), for institutions that share a name.
    """
    institution: str = "Lakemoor State University"
    field: str = "Computer science"
    ror: str | None = None


PROJECT_COHORT = CohortSpec()
PROJECT_ROR = "0l4km7qzz"


def institution_id(t: Tables, spec: CohortSpec) -> int:
    return C.lookup_institution_id(t.affiliations(), spec.institution, spec.ror)


def field_id(t: Tables, spec: CohortSpec) -> int:
    return C.lookup_field_id(t.field_catalog(), spec.field)


def cohort_ids(t: Tables, spec: CohortSpec) -> DataFrame:
    """cohort(I, F) as a one-column DataFrame of distinct paper ids."""
    return C.field_cohort(t.paa(), t.paperfields(), institution_id(t, spec), field_id(t, spec))


def recent_cohort_ids(t: Tables, spec: CohortSpec, start_year: int = 2019) -> DataFrame:
    """Distinct papers of the cohort extract from ``start_year`` (non-retracted rows)."""
    return C.cohort_papers(t.papers(), cohort_ids(t, spec), start_year).select("paperid").distinct()


def out_folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir if out_dir else output_dir(spark, name)
