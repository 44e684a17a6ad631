"""Synthetic shop dataset with five customers, small enough to compute every expected value by hand.

Covers a user without orders (U3), a cohort without orders (U4), tied products with the same name (P1, P2), an unsold
product (P4), a one-cent payment mismatch (O1), a cancelled order (O2), a retried payment and an order in the same
month of a different year (O3), a split payment (O4), and an unpaid order with no line items that predates signup (O5).
"""

from pathlib import Path

from pyspark.sql import SparkSession

from tests.frames import create_arrow_table
from tillbook.schema import TABLES, Tables

CSV = {
    "users": """\
user_id,first_name,last_name,email,country,signup_date,segment,is_active,loyalty_score
U1,Ana,Ito,u1@example.com,US,2023-01-05,consumer,true,100
U2,Ben,Oke,u2@example.com,DE,2023-01-31,vip,false,980
U3,Cy,Poe,u3@example.com,IN,2023-01-15,business,true,500
U4,Di,Roy,u4@example.com,FR,2023-02-01,consumer,true,300
U5,Eli,Sun,u5@example.com,BR,2023-03-10,consumer,true,400
""",
    "products": """\
product_id,name,category,price,currency,inventory_count,is_active
P1,Lamp,Home,40.00,USD,20,true
P2,Lamp,Home,60.00,USD,30,false
P3,Stove,Outdoors,100.00,USD,40,true
P4,Scarf,Apparel,25.00,USD,50,true
""",
    "orders": """\
order_id,user_id,order_date,status,shipping_method,discount_amount,total_amount,currency
O1,U1,2023-06-01,completed,standard,0.00,100.00,USD
O2,U1,2023-06-20,cancelled,express,10.00,50.00,USD
O3,U1,2024-06-02,completed,standard,10.00,30.00,USD
O4,U2,2023-07-04,completed,priority,40.00,200.00,USD
O5,U5,2023-02-20,processing,standard,0.00,20.00,USD
""",
    "order_items": """\
order_item_id,order_id,product_id,quantity,unit_price,line_total
I1,O1,P3,1,100.00,100.00
I2,O2,P2,1,60.00,60.00
I3,O3,P1,1,40.00,40.00
I4,O4,P1,2,40.00,80.00
I5,O4,P2,1,60.00,60.00
I6,O4,P3,1,100.00,100.00
""",
    "payments": """\
payment_id,order_id,payment_date,amount,status,payment_method,transaction_reference
Y1,O1,2023-06-01,100.01,succeeded,card,TXN100001
Y2,O2,2023-06-21,25.00,refunded,card,TXN100002
Y3,O3,2024-06-02,30.00,failed,ach,TXN100003
Y4,O3,2024-06-03,30.00,succeeded,card,TXN100004
Y5,O4,2023-07-04,120.00,succeeded,wallet,TXN100005
Y6,O4,2023-07-05,80.00,succeeded,card,TXN100006
""",
}


def tables(spark: SparkSession) -> Tables:
    typed_tables = {}
    for name, table in TABLES.items():
        raw_rows = [line.split(",") for line in CSV[name].splitlines()[1:]]
        raw_table = create_arrow_table(dict.fromkeys(table.columns, "string"), raw_rows)
        typed_tables[name] = spark.createDataFrame(
            raw_table.cast(create_arrow_table(table.types(), []).schema)
        )
    return typed_tables


def write_csv_files(output_dir: Path, **overrides: str) -> str:
    """Write the five CSV files, applying any per-table content overrides, and return the directory path."""
    output_dir.mkdir()
    for name, text in (CSV | overrides).items():
        (output_dir / f"{name}.csv").write_bytes(text.encode())
    return str(output_dir)
