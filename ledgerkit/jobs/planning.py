"""Planning jobs: budget drafts, revenue forecasts, and role suggestions for newly opened accounts."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.models.account_names import RoleModel, suggestion_accuracy
from ledgerkit.models.forecast import forecast_errors, forecast_revenue
from ledgerkit.operators.budgeting import draft_budget
from ledgerkit.operators.ledger import postings
from ledgerkit.operators.pnl import line_totals
from ledgerkit.schemas import (
    ACCOUNT_LABELS,
    COMPANY_MONTH_KEYS,
    TIMESTAMP_NTZ,
    conform_to_schema,
)
from ledgerkit.scratch import materialize
from ledgerkit.settings import (
    DEFAULT_BUDGET_RULE,
    DEFAULT_ROLES,
    AccountRoles,
    BudgetRule,
)
from ledgerkit.sinks.tables import Output


def write_budget_draft(
    ledger: DataFrame,
    out: Output,
    rule: BudgetRule = DEFAULT_BUDGET_RULE,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write and return the `budget` table, which can serve as the budgets input of any report."""
    return out.write("budget", draft_budget(postings(ledger), rule, roles))


def write_forecast(
    ledger: DataFrame,
    out: Output,
    cutoff_month: dt.date,
    roles: AccountRoles = DEFAULT_ROLES,
) -> DataFrame:
    """Write and return the `forecast` for the year after `cutoff_month`; error metrics go to `forecast_errors`."""
    revenue = line_totals(postings(ledger), COMPANY_MONTH_KEYS, roles).select(
        *COMPANY_MONTH_KEYS, "revenue"
    )
    forecasts = out.write(
        "forecast", forecast_revenue(materialize(revenue, "revenue"), cutoff_month)
    )
    out.write("forecast_errors", forecast_errors(forecasts))
    return forecasts


def write_role_suggestions(
    account_labels: DataFrame, out: Output, training_cutoff: dt.date
) -> DataFrame:
    """Train on labeled accounts opened before `training_cutoff`, and predict a role for all other accounts.

    Writes the `role_model`, the `suggestions`, which are also returned, and their `accuracy` on held-out
    labeled accounts. If the training set is empty, suggestions are null.
    """
    accounts = conform_to_schema(account_labels, ACCOUNT_LABELS, "account_labels")
    is_training = F.col("account_role").isNotNull() & (
        F.col("opened_at") < F.lit(training_cutoff).cast(TIMESTAMP_NTZ)
    )
    training_set = accounts.where(is_training)
    scoring_set = accounts.where(~is_training)
    if training_set.isEmpty():
        predictions = scoring_set.withColumn(
            "suggested_role", F.lit(None).cast("string")
        )
    else:
        model = RoleModel.train(training_set)
        model.save(out, "role_model")
        predictions = model.suggest(scoring_set)
    suggestions = out.write("suggestions", predictions)
    out.write("accuracy", suggestion_accuracy(suggestions))
    return suggestions
