"""Declared schemas of the raw tables.

The viewing tables are CSV-style exports: every column is text, untrimmed, exactly as
imported.  Retail lines carry typed money columns but text dates.  Restaurant tables
are typed; timestamps are wall-clock microseconds without time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _text(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def _typed(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S = StringType()
L = LongType()
I = IntegerType()
B = BooleanType()
TS = TimestampNTZType()
MONEY = DecimalType(10, 2)
RATE = DecimalType(5, 4)

VIEWERS = _text(
    "user_id", "email", "first_name", "last_name", "age", "gender", "country",
    "state_province", "city", "subscription_plan", "subscription_start_date",
    "is_active", "monthly_spend", "primary_device", "household_size", "created_at")

TITLES = _text(
    "movie_id", "title", "content_type", "genre_primary", "genre_secondary",
    "release_year", "duration_minutes", "rating", "language", "country_of_origin",
    "imdb_rating", "production_budget", "box_office_revenue", "number_of_seasons",
    "number_of_episodes", "is_original", "added_to_platform", "content_warning")

WATCH_SESSIONS = _text(
    "session_id", "user_id", "movie_id", "watch_date", "device_type",
    "watch_duration_minutes", "progress_percentage", "action", "quality",
    "location_country", "is_download", "user_rating")

TITLE_REVIEWS = _text(
    "review_id", "user_id", "movie_id", "rating", "review_date", "device_type",
    "is_verified_watch", "helpful_votes", "total_votes", "review_text", "sentiment",
    "sentiment_score")

STORE_LINES = _typed(
    ("row_id", L), ("order_id", S), ("order_date", S), ("ship_date", S),
    ("ship_mode", S), ("customer_id", S), ("customer_name", S), ("segment", S),
    ("product_id", S), ("department", S), ("category", S), ("product_name", S),
    ("id_employee", I), ("sales", DecimalType(14, 4)), ("quantity", I),
    ("discount", DecimalType(4, 2)), ("profit", DecimalType(14, 4)))

BRANCHES = _typed(
    ("branch_id", L), ("branch_code", S), ("name", S), ("address_line1", S),
    ("city", S), ("state", S), ("timezone", S), ("currency_code", S),
    ("tax_rate", RATE), ("service_charge_rate", RATE), ("opened_at", TS),
    ("is_active", B), ("created_at", TS), ("updated_at", TS))

DINING_TABLES = _typed(
    ("table_id", L), ("branch_id", L), ("table_number", S), ("zone", S),
    ("seat_capacity", I), ("qr_code_token", S), ("qr_url", S), ("is_active", B),
    ("last_sanitized_at", TS), ("created_at", TS), ("updated_at", TS))

MENU_ITEMS = _typed(
    ("item_id", L), ("branch_id", L), ("category_id", L), ("category_name", S),
    ("sku", S), ("name", S), ("description", S), ("is_vegetarian", B),
    ("is_spicy", B), ("prep_time_minutes", I), ("base_price", MONEY),
    ("food_cost", MONEY), ("is_available", B), ("available_from", S),
    ("available_to", S), ("created_at", TS), ("updated_at", TS))

QR_SESSIONS = _typed(
    ("session_id", L), ("session_token", S), ("table_id", L), ("customer_id", L),
    ("party_size", I), ("status", S), ("started_at", TS), ("last_activity_at", TS),
    ("closed_at", TS), ("notes", S), ("created_at", TS), ("updated_at", TS))

DINE_ORDERS = _typed(
    ("order_id", L), ("order_number", S), ("session_id", L), ("table_id", L),
    ("branch_id", L), ("assigned_staff_id", L), ("status", S), ("placed_at", TS),
    ("accepted_at", TS), ("served_at", TS), ("completed_at", TS),
    ("discount_amount", MONEY), ("special_instructions", S), ("created_at", TS),
    ("updated_at", TS))

ORDER_LINES = _typed(
    ("change_seq", L), ("op", S), ("order_item_id", L), ("order_id", L),
    ("menu_item_id", L), ("quantity", I), ("unit_price", MONEY), ("tax_rate", RATE),
    ("item_status", S), ("special_request", S), ("changed_at", TS))

PAYMENTS = _typed(
    ("payment_id", L), ("order_id", L), ("payment_reference", S), ("method", S),
    ("provider", S), ("provider_transaction_id", S), ("status", S),
    ("amount", MONEY), ("tip_amount", MONEY), ("captured_amount", MONEY),
    ("idempotency_key", S), ("failure_reason", S), ("paid_at", TS),
    ("created_at", TS), ("updated_at", TS))

STAFF = _typed(
    ("staff_id", L), ("branch_id", L), ("full_name", S), ("role", S), ("email", S), ("phone", S),
    ("hired_at", TS), ("is_active", B), ("created_at", TS), ("updated_at", TS))

PAYMENT_CHANGES = _typed(
    ("change_seq", L), ("op", S), ("payment_id", L), ("order_id", L), ("status", S), ("amount", MONEY),
    ("tip_amount", MONEY), ("captured_amount", MONEY), ("changed_at", TS))

GUESTS = _typed(
    ("customer_id", L), ("full_name", S), ("phone", S), ("email", S), ("loyalty_points", I),
    ("created_at", TS), ("updated_at", TS))

# Requests to add or change sessions and orders; ``given`` names the columns supplied.
INCOMING_ROWS = _typed(
    ("request_seq", L), ("received_at", TS), ("table_name", S), ("given", ArrayType(S)),
    ("session_id", L), ("session_token", S), ("table_id", L), ("customer_id", L), ("party_size", I),
    ("status", S), ("started_at", TS), ("notes", S), ("order_id", L), ("order_number", S),
    ("branch_id", L), ("assigned_staff_id", L), ("placed_at", TS), ("discount_amount", MONEY),
    ("special_instructions", S))

SCHEMAS: dict[str, StructType] = {
    "viewers": VIEWERS,
    "titles": TITLES,
    "watch_sessions": WATCH_SESSIONS,
    "title_reviews": TITLE_REVIEWS,
    "store_lines": STORE_LINES,
    "branches": BRANCHES,
    "dining_tables": DINING_TABLES,
    "menu_items": MENU_ITEMS,
    "qr_sessions": QR_SESSIONS,
    "dine_orders": DINE_ORDERS,
    "order_lines": ORDER_LINES,
    "payments": PAYMENTS,
    "staff": STAFF,
    "payment_changes": PAYMENT_CHANGES,
    "guests": GUESTS,
    "incoming_rows": INCOMING_ROWS,
}

VIEWING_TABLES = ("viewers", "titles", "watch_sessions", "title_reviews")
RESTAURANT_TABLES = ("branches", "dining_tables", "menu_items", "qr_sessions",
                     "dine_orders", "order_lines", "payments")
