"""Account roles: membership tests and the single resolved role (admin before vendor before customer)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_role(role: str, roles: str = "roles") -> Column:
    return F.coalesce(F.array_contains(F.col(roles), role), F.lit(False))


def resolved_role(roles: str = "roles") -> Column:
    return (F.when(has_role("admin", roles), F.lit("admin"))
            .when(has_role("vendor", roles), F.lit("vendor"))
            .when(has_role("customer", roles), F.lit("customer")))
