"""Job discovery and reference SQL loading.

A job is a function named `<name>_job`. If it has an exact SQL equivalent, `<name>.sql` next to its module holds
that query, written in DuckDB's dialect against the raw tables; the tests compare each job with its query. In these
files, `${other}` inlines another file as a subquery, and `SQL_MACROS` expand to the value parsing rules.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

SQL_MACROS = {
    "read_date": (
        "(CASE WHEN regexp_full_match(@, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(@, '0000')"
        " THEN try_strptime(@, '%d/%m/%Y')::DATE END)"
    ),
    "read_number": (
        "(CASE WHEN regexp_full_match(@, '-?[0-9]{1,15}([.][0-9]{1,6})?') THEN TRY_CAST(@ AS DECIMAL(28, 6)) END)"
    ),
    "read_document": "(CASE WHEN regexp_matches(@, '[1-9]') THEN regexp_replace(@, '[^0-9]', '', 'g') END)",
    "read_shift": (
        "(CASE WHEN regexp_matches(@, '^(0[0-9]|1[01])') THEN 'Manha' WHEN regexp_matches(@, '^1[2-7]') THEN 'Tarde'"
        " WHEN regexp_matches(@, '^[0-9]{2}') THEN 'Noite' END)"
    ),
}

_PACKAGE_DIR = Path(__file__).parent
_JOB_SUFFIX = "_job"


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    jobs = {}
    for package in ("plans", "streaming"):
        for module_info in pkgutil.walk_packages(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs.update(
                {
                    name.removesuffix(_JOB_SUFFIX): job
                    for name, job in functions
                    if name.endswith(_JOB_SUFFIX)
                }
            )
    return dict(sorted(jobs.items()))


def get_job_sql(job: Job) -> str | None:
    """Return the job's reference SQL as a self-contained SELECT, or None if it has no exact SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(
        f"{job.__name__.removesuffix(_JOB_SUFFIX)}.sql"
    )
    return _render_sql_template(path) if path.exists() else None


def _render_sql_template(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        (subquery_path,) = _PACKAGE_DIR.rglob(f"{match[1]}.sql")
        return f"({_render_sql_template(subquery_path)})"

    macro_pattern = rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)"
    sql = re.sub(
        macro_pattern,
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
        path.read_text("utf-8"),
    )
    return re.sub(r"\$\{(\w+)\}", render_subquery, sql.strip())
