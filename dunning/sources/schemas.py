"""Explicit schemas of every input table and of the delivery layout.

Inputs are read with these schemas, never inferred, so a feed that changes type fails
loudly at the scan instead of silently changing a join key.
"""

from pyspark.sql import types as T

_MONEY = T.DecimalType(20, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POSITIONS = _schema(
    ("account_no", T.LongType()),
    ("tax_root", T.LongType()),
    ("product_code", T.LongType()),
    ("product", T.StringType()),
    ("person_type", T.StringType()),
    ("managing_area", T.StringType()),
    ("franchise", T.StringType()),
    ("sub_channel", T.StringType()),
    ("block_code", T.StringType()),
    ("days_overdue", T.IntegerType()),
    ("book_balance", _MONEY),
    ("snapshot", T.IntegerType()),
    ("loaded_at", T.TimestampType()),
)

COLLECTION_CONTRACTS = _schema(
    ("contract_no", T.StringType()),
    ("product_code", T.StringType()),
    ("client_key", T.StringType()),
    ("current_balance", _MONEY),
    ("in_litigation", T.StringType()),
    ("closure_code", T.StringType()),
    ("holder_type", T.StringType()),
    ("last_overdue_date", T.DateType()),
    ("state_code", T.StringType()),
    ("billing_city", T.StringType()),
    ("snapshot", T.StringType()),
)

DEBTORS = _schema(
    ("client_key", T.StringType()),
    ("snapshot", T.StringType()),
    ("full_name", T.StringType()),
    ("birth_date", T.DateType()),
    ("updated_at", T.TimestampType()),
)

PHONES = _schema(
    ("client_key", T.StringType()),
    ("phone", T.StringType()),
    ("score", T.StringType()),
    ("ref_date", T.StringType()),
)

EMAILS = _schema(
    ("client_key", T.StringType()),
    ("preference", T.IntegerType()),
    ("email", T.StringType()),
)

NOTICE_ACTIONS = _schema(
    ("notice_contract", T.LongType()),
    ("product_code", T.LongType()),
    ("name", T.StringType()),
    ("tax_root", T.LongType()),
    ("acted", T.IntegerType()),
    ("month", T.IntegerType()),
)

NOTICE_FEED = _schema(
    ("product_code", T.StringType()),
    ("notice_contract", T.StringType()),
    ("name", T.StringType()),
    ("tax_id", T.StringType()),
    ("month", T.IntegerType()),
)

CONTRACT_CAPS = _schema(
    ("client_id", T.LongType()),
    ("account_no", T.LongType()),
    ("cap_status", T.StringType()),
    ("load_date", T.DateType()),
)

CUSTOMER_CAPS = _schema(
    ("client_id", T.LongType()),
    ("tax_id", T.StringType()),
    ("cap_status", T.StringType()),
    ("load_date", T.DateType()),
)

NOTARY_LEDGER = _schema(
    ("protocol_id", T.LongType()),
    ("document", T.StringType()),
    ("office", T.StringType()),
    ("status", T.StringType()),
    ("sent_at", T.TimestampType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "positions": POSITIONS,
    "collection_contracts": COLLECTION_CONTRACTS,
    "debtors": DEBTORS,
    "phones": PHONES,
    "emails": EMAILS,
    "notice_actions": NOTICE_ACTIONS,
    "notice_feed": NOTICE_FEED,
    "contract_caps": CONTRACT_CAPS,
    "customer_caps": CUSTOMER_CAPS,
    "notary_ledger": NOTARY_LEDGER,
}

INPUT_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# The vendor's 18-column delivery layout, in file order.
LAYOUT_SCHEMA = _schema(
    ("RELACIONAMENTO", T.StringType()),
    ("RAZAO_SOCIAL", T.StringType()),
    ("DTA_ATU", T.DateType()),
    ("NUM_CPF", T.StringType()),
    ("REPRESENTANTE_LEGAL", T.StringType()),
    ("AVALISTA", T.StringType()),
    ("NOME_COMPLETO", T.StringType()),
    ("CGCCPF", T.StringType()),
    ("EMAIL_CLIENTE", T.StringType()),
    ("TELEFONE_COMPLET", T.StringType()),
    ("NUM_CNPJ_RAIZ", T.StringType()),
    ("DOCUMENTO_DE_ORIGEM", T.LongType()),
    ("VALOR_DIVIDA", T.DecimalType(20, 2)),
    ("NOTIFICA", T.StringType()),
    ("DATA_VALOR", T.DateType()),
    ("JA_RECEBEU", T.IntegerType()),
    ("HDG_APROX_AVAP", T.DoubleType()),
    ("grupo_APROX_AVAP", T.IntegerType()),
)

LAYOUT_COLUMNS: tuple[str, ...] = tuple(f.name for f in LAYOUT_SCHEMA.fields)
