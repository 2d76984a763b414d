"""The source tables of the order warehouse, as Parquet files or folders named ``<table>.parquet``.

Schemas are explicit, so reads skip schema inference and schema drift causes a failure.
"""

from pyspark.sql import DataFrame, SparkSession

STATUS_COLUMNS = "order_id bigint, status_id bigint"
ASSIGNMENT_COLUMNS = "order_id bigint, employee_id bigint"
EMPLOYEE_COLUMNS = (
    "employee_id bigint, employee_name string, sex_flg boolean, age_num int"
)
STATUS_DICT_COLUMNS = (
    "status_id bigint, status_name string, next_status_list array<bigint>"
)

EVENT_COLUMNS = "create_dttm timestamp, operation_type string, updated_dttm timestamp"
VERSION_COLUMNS = (
    "valid_from_dttm timestamp, valid_to_dttm timestamp, "
    "deleted_flg boolean, deleted_dttm timestamp, src_name string"
)

SCHEMAS = {
    "status_log": f"{STATUS_COLUMNS}, {EVENT_COLUMNS}",
    "assignment_log": f"{ASSIGNMENT_COLUMNS}, {EVENT_COLUMNS}",
    "order_snapshots": (
        f"{STATUS_COLUMNS}, employee_id bigint, create_dttm timestamp, snapshot_dttm timestamp"
    ),
    "employee_snapshots": f"{EMPLOYEE_COLUMNS}, snapshot_dttm timestamp",
    "csv_records": "file_name string, feed string, record_no bigint, record_text string",
    "status_hist": f"{STATUS_COLUMNS}, {VERSION_COLUMNS}",
    "assignment_hist": f"{ASSIGNMENT_COLUMNS}, {VERSION_COLUMNS}",
    "employee_hist": f"{EMPLOYEE_COLUMNS}, {VERSION_COLUMNS}",
    "status_dict_hist": f"{STATUS_DICT_COLUMNS}, {VERSION_COLUMNS}",
    "rate_quotes": "quote_id bigint, code string, quote_dttm timestamp_ntz, quote_value double",
    "bank_accounts": (
        "account_num string, balance_account_cd string, bic string, is_corr boolean, "
        "cur_cd string, inn string, counterparty_id bigint, opened_date date"
    ),
    "counterparty_hist": (
        "counterparty_id bigint, version_id bigint, counterparty_name string, "
        "effective_from_date date, effective_to_date date"
    ),
}


def table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))
