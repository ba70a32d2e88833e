"""Declared schemas of the operational source tables.

Every source table is read under an explicit schema, so a drifting export fails loudly instead of
being silently re-typed. ``NOT_NULL`` and ``MAX_LENGTH`` are the source database's declared rules; the
warehouse load does not rely on them but the audits report how often the exports break them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_I = T.IntegerType()
_SH = T.ShortType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "app_users": _struct(
        ("user_id", _L), ("full_name", _S), ("phone", _S), ("gender", _S), ("tax_id", _S),
        ("birth_date", _D), ("email", _S), ("username", _S), ("password", _S),
        ("description", _S), ("updated_at", _TS),
    ),
    "provider_profiles": _struct(
        ("provider_id", _L), ("hourly_rate", _MONEY), ("wallet_credential", _S), ("updated_at", _TS),
    ),
    "care_types": _struct(
        ("type_id", _L), ("type_name", _S), ("description", _S), ("updated_at", _TS),
    ),
    "addresses": _struct(
        ("address_id", _L), ("state", _S), ("city", _S), ("street", _S), ("district", _S),
        ("number", _I), ("user_id", _L), ("updated_at", _TS),
    ),
    "opportunities": _struct(
        ("opportunity_id", _L), ("requested_at", _TS), ("title", _S), ("description", _S),
        ("type_id", _L), ("client_id", _L), ("provider_id", _L), ("preferred_provider_id", _L),
        ("status", _S), ("is_public", _SH), ("updated_at", _TS),
    ),
    "applications": _struct(
        ("application_id", _L), ("provider_id", _L), ("opportunity_id", _L), ("updated_at", _TS),
    ),
    "services": _struct(
        ("service_id", _L), ("opportunity_id", _L), ("client_id", _L), ("provider_id", _L),
        ("status", _S), ("updated_at", _TS),
    ),
    "meetings": _struct(
        ("meeting_id", _L), ("service_id", _L), ("service_date", _TS), ("start_time", _S),
        ("end_time", _S), ("state", _S), ("city", _S), ("district", _S), ("street", _S),
        ("place_number", _I), ("landmark", _S), ("amount", _MONEY), ("updated_at", _TS),
    ),
    "payments": _struct(
        ("payment_id", _L), ("service_id", _L), ("paid_at", _TS), ("method", _S), ("updated_at", _TS),
    ),
    "service_status_log": _struct(
        ("service_id", _L), ("status", _S), ("changed_at", _TS), ("received_at", _TS), ("channel", _S),
    ),
}

# Primary key of each source table, as declared by the operational database.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "app_users": ("user_id",),
    "provider_profiles": ("provider_id",),
    "care_types": ("type_id",),
    "addresses": ("address_id",),
    "opportunities": ("opportunity_id",),
    "applications": ("application_id",),
    "services": ("service_id",),
    "meetings": ("meeting_id",),
    "payments": ("payment_id",),
    "service_status_log": ("service_id", "status", "changed_at"),
}

# Columns the operational schema declares nullable; every other column is declared NOT NULL.
NULLABLE: dict[str, frozenset[str]] = {
    "app_users": frozenset(),
    "provider_profiles": frozenset({"wallet_credential"}),
    "care_types": frozenset({"description"}),
    "addresses": frozenset({"number"}),
    "opportunities": frozenset({"description", "provider_id", "preferred_provider_id", "status"}),
    "applications": frozenset(),
    "services": frozenset(),
    "meetings": frozenset(
        c for c in SOURCE_SCHEMAS["meetings"].fieldNames() if c not in ("meeting_id", "service_id", "updated_at")
    ),
    "payments": frozenset({"method"}),
}

# Declared maximum lengths in characters (the VARCHAR/CHAR sizes of the operational schema).
MAX_LENGTH: dict[str, dict[str, int]] = {
    "app_users": {"full_name": 45, "phone": 13, "gender": 45, "tax_id": 11, "email": 45,
                  "username": 45, "password": 15, "description": 500},
    "addresses": {"state": 2, "city": 45, "street": 45, "district": 45},
    "provider_profiles": {"wallet_credential": 45},
    "care_types": {"type_name": 100, "description": 300},
    "opportunities": {"title": 50, "description": 300, "status": 45},
    "services": {"status": 45},
    "meetings": {"state": 2, "city": 45, "district": 100, "street": 100, "landmark": 100},
    "payments": {"method": 50},
}

# Declared references between source tables: (child, column, parent, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("addresses", "user_id", "app_users", "user_id"),
    ("provider_profiles", "provider_id", "app_users", "user_id"),
    ("opportunities", "client_id", "app_users", "user_id"),
    ("opportunities", "type_id", "care_types", "type_id"),
    ("applications", "provider_id", "provider_profiles", "provider_id"),
    ("applications", "opportunity_id", "opportunities", "opportunity_id"),
    ("services", "opportunity_id", "opportunities", "opportunity_id"),
    ("meetings", "service_id", "services", "service_id"),
    ("payments", "service_id", "services", "service_id"),
)

# Allowed values of the status and method columns (declared CHECK constraints).
OPPORTUNITY_STATUSES = ("OPEN", "FILLED", "CLOSED")
SERVICE_STATUSES = ("IN_PROGRESS", "CANCELLED", "COMPLETED")
PAYMENT_METHODS = ("CASH", "CARD")
