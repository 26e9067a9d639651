"""Input table schemas. Timestamps are timezone-naive and interpreted as UTC."""

SCHEMAS = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "events": """event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
    "activity_log": """event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, user_id bigint,
        device_id bigint, event_type string, product_id bigint, amount decimal(12,2), load_ms int,
        url string, props string""",
    "collector_lines": "line_id bigint, file_name string, received_at timestamp_ntz, raw_line string",
    "order_exports": "line_id bigint, file_name string, exported_at timestamp_ntz, raw_line string",
    "accounts": "user_id bigint, created_at timestamp_ntz, tier string, country string, email string",
    "account_changes": """change_id bigint, user_id bigint, op string, changed_at timestamp_ntz,
        received_at timestamp_ntz, tier string, country string, email string""",
    "device_logins": "device_id bigint, user_id bigint, login_at timestamp_ntz",
    "products": """product_id bigint, title string, category_id bigint, tags array<string>,
        parcel struct<weight_g: int, fragile: boolean>, embedding array<float>""",
    "categories": "category_id bigint, parent_id bigint, title string",
    "search_vectors": "query_id bigint, embedding array<float>",
    "price_changes": "price_id bigint, product_id bigint, valid_from timestamp_ntz, price decimal(12,2)",
    "promotions": """promo_id bigint, product_id bigint, starts_at timestamp_ntz, ends_at timestamp_ntz,
        percent_off int""",
    "stock_snapshots": "snapshot_date date, product_id bigint, warehouse string, shelf string, on_hand int",
    "purchase_quantities": "event_id bigint, quantity int",
}

EMBEDDING_SIZE = 64
