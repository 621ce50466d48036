"""Field names, schemas and default values shared by all jobs.

A *key* is a field's name in messages and CSV headers (``Time``, ``V1``, ``Amount``); a *column* is
its name in typed tables (``tx_time``, ``v1``, ``amount``).
"""

# Transaction message fields, in published order.
COMPONENT_KEYS = tuple(f"V{index}" for index in range(1, 29))
FEATURE_KEYS = (*COMPONENT_KEYS, "Amount")
NUMERIC_KEYS = ("Time", *FEATURE_KEYS)
MESSAGE_KEYS = (*NUMERIC_KEYS, "Class")
FRAUD_FLAG = "is_fraud"

COMPONENT_COLUMNS = tuple(key.lower() for key in COMPONENT_KEYS)
FEATURE_COLUMNS = (*COMPONENT_COLUMNS, "amount")
# Transactions have no ID, so these columns form a composite natural key.
TRANSACTION_KEY_COLUMNS = ("tx_time", *FEATURE_COLUMNS)
TRANSACTION_COLUMNS = (*TRANSACTION_KEY_COLUMNS, "tx_class")
KEY_TO_COLUMN = dict(zip(MESSAGE_KEYS, TRANSACTION_COLUMNS))

POSITION_COLUMNS = ("partition_no", "offset_no")

IDENTITY_SCHEMA = ", ".join(f"{column} double" for column in TRANSACTION_KEY_COLUMNS)
TRANSACTION_SCHEMA = f"{IDENTITY_SCHEMA}, tx_class int"
POSITION_SCHEMA = "partition_no bigint, offset_no bigint"

# Screening defaults: topic names, the rule's amount threshold and the model's probability
# threshold (both exclusive), and the random seed for all sampling and forest training.
TRANSACTIONS_TOPIC = "transactions"
ALERTS_TOPIC = "fraud_alerts"
AMOUNT_THRESHOLD = 2000.0
FRAUD_THRESHOLD = 0.5
SEED = 42

# ``Time`` is measured in seconds since this UTC timestamp.
TIME_ORIGIN = "2025-03-01 00:00:00"
