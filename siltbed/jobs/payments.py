"""Target schema that payment records of all schema versions are conformed to."""

from pyspark.sql.types import StructType

from siltbed.records.schema import union_struct

_FIELDS = """
    payment_id BIGINT, account_id BIGINT, paid_at TIMESTAMP, amount DECIMAL(38,9), stage STRING,
    note STRING, billing STRUCT<city: STRING, postcode: STRING>, tags MAP<STRING, STRING>,
    lines ARRAY<STRUCT<sku: STRING, quantity: INT, price: DECIMAL(12,2), shipped_at: TIMESTAMP>>"""

_PAYMENT_METHOD_FIELDS = {
    "card": "brand STRING, last_digits STRING",
    "transfer": "bank_code STRING, booked_on DATE",
    "voucher": "code STRING, expires_at TIMESTAMP",
}

BASE_FIELDS = [
    "payment_id",
    "account_id",
    "paid_at",
    "amount",
    "stage",
    "note",
    "billing",
]


def payment_schema(*field_names: str) -> StructType:
    """Return the target payment schema, projected to the given fields."""
    method_type = union_struct(
        {name: StructType.fromDDL(ddl) for name, ddl in _PAYMENT_METHOD_FIELDS.items()}
    )
    full_schema = StructType.fromDDL(_FIELDS).add("method", method_type)
    return StructType([full_schema[name] for name in field_names])
