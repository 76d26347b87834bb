"""Transaction table schema and the column groups used by the jobs."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column's name, Spark SQL type and CSV header name."""

    name: str
    type: str
    header: str


TRANSACTION_FIELDS = (
    Field("transaction_id", "string", "TransactionId"),
    Field("batch_id", "string", "BatchId"),
    Field("account_id", "string", "AccountId"),
    Field("subscription_id", "string", "SubscriptionId"),
    Field("customer_id", "string", "CustomerId"),
    Field("currency_code", "string", "CurrencyCode"),
    Field("country_code", "int", "CountryCode"),
    Field("provider_id", "string", "ProviderId"),
    Field("product_id", "string", "ProductId"),
    Field("product_category", "string", "ProductCategory"),
    Field("channel_id", "string", "ChannelId"),
    Field("amount", "double", "Amount"),
    Field("txn_value", "bigint", "Value"),
    Field("transaction_start_time", "timestamp", "TransactionStartTime"),
    Field("pricing_strategy", "int", "PricingStrategy"),
    Field("fraud_result", "int", "FraudResult"),
)
TRANSACTION_COLUMNS = tuple(field.name for field in TRANSACTION_FIELDS)

TIME_COLUMN = "transaction_start_time"
MONEY_COLUMNS = ("amount", "txn_value")
CATEGORICALS = (
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "pricing_strategy",
)
PROFILED_CATEGORICALS = (*CATEGORICALS, "fraud_result")

# Transaction-level features available for binning, and customer-level measures.
TRANSACTION_NUMBERS = ("amount", "fraud_result")
TRANSACTION_FEATURES = (*TRANSACTION_NUMBERS, *CATEGORICALS)
MEASURES = ("recency", "frequency", "monetary", "stability")

# Suffix appended to a feature name to name its weight of evidence (WoE) column.
WOE_SUFFIX = "_woe"

# Input features of the default models, in the column order of the train and test tables.
MODEL_FEATURES = (
    "stability",
    "monetary",
    "risk_score",
    "frequency",
    "recency",
    "recency_woe",
    "amount",
    "frequency_woe",
    "provider_id_woe",
    "product_id_woe",
    "amount_woe",
    "pricing_strategy_woe",
)

# Label column of the train and test tables; 1 means high risk.
LABEL = "vd"
SPLITS = ("train", "test")
