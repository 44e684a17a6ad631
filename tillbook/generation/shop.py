"""Generate the five tables of a synthetic shop dataset.

Every value is derived from the seed and the row number, and child row numbers are derived from the parent's.
No row depends on a global counter, so generation needs no sort and is deterministic on any cluster. The
trade-off is that order and line numbers have gaps.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.draws import RowRandomGenerator, string_array_sql
from tillbook.schema import (
    CANCELLED,
    FAILED,
    PROCESSING,
    SUCCEEDED,
    VARIANT_SUFFIXES,
    FieldKind,
    Tables,
)
from tillbook.sources.scratch import materialize

# Fictional customer and product names.
FIRST_NAMES = (
    "Anouk",
    "Bram",
    "Cleo",
    "Dario",
    "Esme",
    "Farid",
    "Greta",
    "Hiro",
    "Ines",
    "Joss",
)
LAST_NAMES = (
    "Aldane",
    "Birkett",
    "Corvin",
    "Dunmore",
    "Elwick",
    "Farrow",
    "Gestel",
    "Halvor",
    "Ivers",
    "Jarnac",
)
BASE_PRODUCTS = {
    "Electronics": ("Pocket Projector", "Desk Radio", "Travel Charger"),
    "Home": ("Linen Throw", "Ceramic Teapot", "Reading Lamp"),
    "Outdoors": ("Folding Stool", "Camp Lantern", "Canvas Hammock"),
    "Apparel": ("Merino Scarf", "Rain Poncho", "Denim Cap"),
    "Beauty": ("Clay Mask", "Almond Balm", "Bamboo Brush"),
}

# Categorical values, with probabilities where the distribution is not uniform.
COUNTRIES = ("US", "CA", "DE", "IN", "GB", "AU", "BR", "NL", "FR")
SEGMENTS = {"consumer": 0.7, "business": 0.2, "vip": 0.1}
ORDER_STATUSES = {PROCESSING: 0.2, "completed": 0.7, CANCELLED: 0.1}
SHIPPING_METHODS = ("standard", "express", "priority")
PAYMENT_METHODS = ("card", "ach", "paypal", "wallet")
PAYMENT_STATUSES = (SUCCEEDED, FAILED, "refunded")
CURRENCY = "USD"

# Inclusive value ranges and event probabilities. Date spans are (start date, maximum offset in days).
SIGNUP_DATE_SPAN = (date(2023, 1, 1), 640)
LOYALTY_SCORE_RANGE = (100, 980)
ACTIVE_USER_PROBABILITY = 0.9
BASE_PRICE_CENTS = (25_00, 480_00)
BASE_STOCK_RANGE = (20, 500)
ACTIVE_BASE_PRODUCT_PROBABILITY = 0.95
VARIANT_PRICE_FACTOR_RANGE = (0.8, 1.25)
MIN_VARIANT_CENTS = 12_00
VARIANT_STOCK_RANGE = (15, 420)
MAX_ORDERS, MAX_VIP_ORDERS = 5, 7
ORDER_DATE_SPAN = (date(2023, 6, 1), 450)
DISCOUNT_CENTS_RANGE = (0, 45_00)
MAX_LINES = 4
QUANTITY_RANGE = (1, 3)
FORCED_SUCCESS_PROBABILITY = 0.92
UNSUCCESSFUL_AMOUNT_FRACTION_RANGE = (0.1, 0.9)
MAX_PAYMENT_DELAY_DAYS = 5
TRANSACTION_NUMBER_RANGE = (100_000, 999_999)

_BASE_NAMES = [name for names in BASE_PRODUCTS.values() for name in names]
_BASE_CATEGORIES = [
    category for category, names in BASE_PRODUCTS.items() for _ in names
]
_ROWS_PER_TASK = 1_000_000


def _format_key_sql(prefix: str, number: str) -> str:
    return f"'{prefix}-' || if({number} < 10000, lpad(string({number}), 5, '0'), string({number}))"


def _cents_to_money_sql(cents: str) -> str:
    return f"cast({cents} * 0.01 AS {FieldKind.MONEY.value})"


def _generate_child_rows(
    parents: DataFrame, count_sql: str, block_size: int
) -> DataFrame:
    """Generate `count_sql` child row numbers (`no`) per parent, reserving `block_size` numbers for each parent."""
    slots = parents.selectExpr(
        "no", f"explode(slice(sequence(1, {block_size}), 1, int({count_sql}))) AS slot"
    )
    return slots.selectExpr(f"(no - 1) * {block_size} + slot AS no")


def _parent_number_sql(block_size: int) -> str:
    """Return SQL for the parent row number of a child created by `_generate_child_rows`."""
    return f"((no - 1) DIV {block_size} + 1)"


@dataclass(frozen=True)
class Shop:
    """Generates synthetic shop tables for a given seed and dataset size."""

    spark: SparkSession
    seed: int = 42
    user_count: int = 95
    product_count: int = 32

    def users(self) -> DataFrame:
        """Generate users. Each email includes the row number to make it unique."""
        rng = self._draws("no")
        first_name = rng.choice("first name", FIRST_NAMES)
        last_name = rng.choice("last name", LAST_NAMES)
        return self._numbers(self.user_count).selectExpr(
            f"{_format_key_sql('USR', 'no')} AS user_id",
            f"{first_name} AS first_name",
            f"{last_name} AS last_name",
            f"lower(concat({first_name}, '.', {last_name}, no, '@example.com')) AS email",
            f"{rng.choice('country', COUNTRIES)} AS country",
            f"{rng.day('signup', *SIGNUP_DATE_SPAN)} AS signup_date",
            f"{self._segment()} AS segment",
            f"{rng.chance('user is active', ACTIVE_USER_PROBABILITY)} AS is_active",
            f"{rng.integer('loyalty', *LOYALTY_SCORE_RANGE)} AS loyalty_score",
        )

    def products(self) -> DataFrame:
        """Generate base products, then repriced variants of any earlier product, including other variants."""
        rng = self._draws("no")
        is_base = f"no <= {len(_BASE_NAMES)}"
        suffixes = f"transform(variants, step -> {self._draws('step').choice('suffix', VARIANT_SUFFIXES)})"
        stock = f"if({is_base}, {rng.integer('stock', *BASE_STOCK_RANGE)}, {rng.integer('stock', *VARIANT_STOCK_RANGE)})"
        return self._catalogue.selectExpr(
            f"{_format_key_sql('PRD', 'no')} AS product_id",
            f"concat_ws(' ', get({string_array_sql(_BASE_NAMES)}, int(base_no - 1)), {suffixes}) AS name",
            f"get({string_array_sql(_BASE_CATEGORIES)}, int(base_no - 1)) AS category",
            f"{_cents_to_money_sql('cents')} AS price",
            f"'{CURRENCY}' AS currency",
            f"{stock} AS inventory_count",
            f"NOT {is_base} OR {rng.chance('product is active', ACTIVE_BASE_PRODUCT_PROBABILITY)} AS is_active",
        )

    def order_items(self) -> DataFrame:
        """Generate one to four lines per order, each for a random product at its catalogue price."""
        return self._order_items_of(self._lines)

    def orders(self) -> DataFrame:
        """Generate orders. Each total is the sum of the line totals minus the discount, floored at zero."""
        return self._orders_of(self._totals_of(self._baskets()))

    def payments(self) -> DataFrame:
        """Generate one payment per order. Unsuccessful payments cover only part of the order total."""
        return self._payments_of(self._totals_of(self._baskets()))

    def sales(self) -> Tables:
        """Generate orders, order items and payments, materializing their shared priced lines once."""
        baskets = materialize(self._baskets())
        totals = self._totals_of(baskets)
        return {
            "orders": self._orders_of(totals),
            "order_items": self._order_items_of(baskets.selectExpr("inline(lines)")),
            "payments": self._payments_of(totals),
        }

    def tables(self) -> Tables:
        """Generate all five tables."""
        return {"users": self.users(), "products": self.products(), **self.sales()}

    def _order_items_of(self, lines: DataFrame) -> DataFrame:
        return lines.selectExpr(
            f"{_format_key_sql('ITM', 'no')} AS order_item_id",
            f"{_format_key_sql('ORD', _parent_number_sql(MAX_LINES))} AS order_id",
            f"{_format_key_sql('PRD', 'product_no')} AS product_id",
            "quantity",
            f"{_cents_to_money_sql('cents')} AS unit_price",
            f"{_cents_to_money_sql('cents * quantity')} AS line_total",
        )

    def _orders_of(self, totals: DataFrame) -> DataFrame:
        return totals.selectExpr(
            f"{_format_key_sql('ORD', 'no')} AS order_id",
            f"{_format_key_sql('USR', _parent_number_sql(MAX_VIP_ORDERS))} AS user_id",
            "order_date",
            "status",
            f"{self._draws('no').choice('shipping', SHIPPING_METHODS)} AS shipping_method",
            f"{_cents_to_money_sql('discount_cents')} AS discount_amount",
            f"{_cents_to_money_sql('total_cents')} AS total_amount",
            f"'{CURRENCY}' AS currency",
        )

    def _payments_of(self, totals: DataFrame) -> DataFrame:
        rng = self._draws("no")
        is_forced_success = f"status != '{CANCELLED}' AND {rng.chance('paid outright', FORCED_SUCCESS_PROBABILITY)}"
        payment_status = f"if({is_forced_success}, '{SUCCEEDED}', {rng.choice('payment status', PAYMENT_STATUSES)})"
        paid_fraction = f"if({payment_status} = '{SUCCEEDED}', 1D, {rng.fraction('paid share', *UNSUCCESSFUL_AMOUNT_FRACTION_RANGE)})"
        return totals.selectExpr(
            f"{_format_key_sql('PAY', 'no')} AS payment_id",
            f"{_format_key_sql('ORD', 'no')} AS order_id",
            f"{rng.day('payment delay', 'order_date', MAX_PAYMENT_DELAY_DAYS)} AS payment_date",
            f"{_cents_to_money_sql(f'bigint(rint(total_cents * {paid_fraction}))')} AS amount",
            f"{payment_status} AS status",
            f"{rng.choice('method', PAYMENT_METHODS)} AS payment_method",
            f"'TXN' || {rng.integer('transaction', *TRANSACTION_NUMBER_RANGE)} AS transaction_reference",
        )

    def _draws(self, row_no: str) -> RowRandomGenerator:
        return RowRandomGenerator(self.seed, row_no)

    def _tasks(self, row_count: int) -> int:
        return max(
            self.spark.sparkContext.defaultParallelism, ceil(row_count / _ROWS_PER_TASK)
        )

    def _numbers(self, row_count: int) -> DataFrame:
        return self.spark.range(
            1, row_count + 1, numPartitions=self._tasks(row_count)
        ).toDF("no")

    def _segment(self) -> str:
        return self._draws("no").weighted("segment", SEGMENTS)

    @cached_property
    def _lines(self) -> DataFrame:
        """Priced order lines with columns `(no, product_no, quantity, cents)`."""
        rng = self._draws("no")
        max_orders = f"if({self._segment()} = 'vip', {MAX_VIP_ORDERS}, {MAX_ORDERS})"
        orders = _generate_child_rows(
            self._numbers(self.user_count),
            rng.integer("orders", 0, max_orders),
            MAX_VIP_ORDERS,
        )
        lines = _generate_child_rows(
            orders, rng.integer("lines", 1, MAX_LINES), MAX_LINES
        ).selectExpr(
            "no",
            f"{rng.integer('product', 1, self.product_count)} AS product_no",
            f"{rng.integer('quantity', *QUANTITY_RANGE)} AS quantity",
        )
        return lines.join(
            self._catalogue.selectExpr("no AS product_no", "cents"), "product_no"
        )

    def _baskets(self) -> DataFrame:
        """Return each order's `no`, `lines` and subtotal in `cents`, with the same partition count as users."""
        lines = self._lines.selectExpr(
            f"{_parent_number_sql(MAX_LINES)} AS no", "struct(*) AS line"
        )
        by_order = lines.repartition(self._tasks(self.user_count), "no").groupBy("no")
        return by_order.agg(
            F.expr("collect_list(line) AS lines"),
            F.expr("sum(line.cents * line.quantity) AS cents"),
        )

    def _totals_of(self, baskets: DataFrame) -> DataFrame:
        """Return `(no, order_date, status, discount_cents, total_cents)` for each order."""
        rng = self._draws("no")
        discount = rng.integer("discount", *DISCOUNT_CENTS_RANGE)
        return baskets.selectExpr(
            "no",
            f"{rng.day('order date', *ORDER_DATE_SPAN)} AS order_date",
            f"{rng.weighted('order status', ORDER_STATUSES)} AS status",
            f"{discount} AS discount_cents",
            f"greatest(cents - {discount}, 0) AS total_cents",
        )

    @cached_property
    def _catalogue(self) -> DataFrame:
        """Products with their `no`, `base_no`, path of `variants` from the base product, and price in `cents`.

        A product's parent is derived from the seed and its number, so each row computes its ancestry without a join.
        """
        price_factor = self._draws("step").fraction(
            "variant price", *VARIANT_PRICE_FACTOR_RANGE
        )
        reprice_lambda = f"(cents, step) -> greatest(bigint(rint(cents * {price_factor})), {MIN_VARIANT_CENTS})"
        base_cents = self._draws("base_no").integer("base price", *BASE_PRICE_CENTS)
        return (
            self._numbers(self.product_count)
            .selectExpr("no", f"{self._ancestry()} AS ancestry")
            .selectExpr(
                "no",
                "ancestry[0] AS base_no",
                "slice(ancestry, 2, size(ancestry)) AS variants",
            )
            .selectExpr(
                "*", f"aggregate(variants, {base_cents}, {reprice_lambda}) AS cents"
            )
        )

    def _ancestry(self) -> str:
        """Return SQL for the array of product numbers from the base product down to `no`.

        A parent's number is on average half its child's. After 64 iterations plus the bit length of
        `product_count`, the probability that a path has not reached its base product is below 2**-64.
        """
        parent_no = self._draws("path[0]").integer("parent", 1, "path[0] - 1")
        prepend_parent = f"(path, unused) -> if(path[0] > {len(_BASE_NAMES)}, array({parent_no}) || path, path)"
        max_depth = 64 + ceil(log2(self.product_count + 1))
        return f"aggregate(array_repeat(0, {max_depth}), cast(array(no) AS array<bigint>), {prepend_parent})"
