"""Plain SQL statements of the jobs whose result SQL over the raw tables can state.

They are kept beside the code they describe and used as independent checks.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

STATEMENTS = {
    "read_ratings": "sources/current_ratings.sql",
    "read_qrels": "sources/judgments.sql",
    "read_run": "sources/run_hits.sql",
    "rating_summary": "operators/rating_summary.sql",
    "profile_stats": "operators/user_profile_stats.sql",
    "user_similarity": "operators/user_similarity.sql",
    "apply_rating_changes": "operators/merged_ratings.sql",
}


def statement(name: str) -> str:
    with open(os.path.join(_HERE, STATEMENTS[name]), encoding="utf-8") as fh:
        return fh.read()


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in STATEMENTS}
