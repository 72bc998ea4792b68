"""Keys and SQL predicates for classifying the task attempts in ``task_runs``.

A run is identified by its job (``dag_id``) and ``execution_date``. Its tasks are create, export, load and
compare. Any non-null ``error_text``, even an empty string, marks a failed attempt.
"""

RUN_KEY = ("dag_id", "execution_date")
RUN_COLUMNS = "dag_id string, execution_date timestamp_ntz"

MISMATCH_MESSAGE = "Row count mismatch detected."

COUNTS_MATCH = "source_row <=> destination_row"
MISMATCHED = f"(error_text IS NULL AND task_id = 'compare' AND NOT {COUNTS_MATCH})"
CONFIRMED = f"(error_text IS NULL AND task_id = 'compare' AND {COUNTS_MATCH})"
SUCCEEDED = f"(error_text IS NULL AND NOT {MISMATCHED})"
RETRIES_EXHAUSTED = "(error_text IS NOT NULL AND try_number > coalesce(retries, 0))"
NEEDS_ATTENTION = f"({RETRIES_EXHAUSTED} OR {MISMATCHED})"
