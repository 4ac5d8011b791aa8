"""Payment methods of stored orders, corrected after codes were added to the lookups.

An order whose payment code no lookup row explains is stored without a method.
Once the missing rows have been added, later loads resolve the code, but orders
loaded before keep the gap. The backfill closes it in the warehouse's order
tables: each order without a method whose code now resolves gets it, and a
platform-two order found to be paid by credit also gets its surcharge. Every other
value stays as stored, blank identities of erased customers included.

Only orders without a method are looked at. Platform two stores its payment code;
platform one's is read from the raw export again, from the copy that was loaded. A
table in which nothing resolves is not written, so a second run changes nothing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA, QUERO
from fornada.functions.money import credit_surcharge
from fornada.operators.lookups import payment_method
from fornada.plans.erasure import ORDER_TABLES
from fornada.plans.loads import ORDER_WITH_FILE
from fornada.session import ensure_rdd_checkpoint_dir
from fornada.sources.dimensions import Dimensions
from fornada.sources.tables import Tables
from fornada.sources.warehouse import WarehouseTable

#: Conditions on stored orders: payment method missing, and known.
_UNNAMED, _NAMED = "forma_pagamento <=> ''", "NOT forma_pagamento <=> ''"


class ExtendedTables(Tables):
    """A table folder whose lookup tables have more rows, placed after their own.

    ``added`` maps lookup names to rows with the lookup's columns and a
    ``line_no`` that orders them. A key that the folder's table holds keeps its row.
    """

    def __init__(self, spark, folder: str, added: dict[str, DataFrame]):
        super().__init__(spark, folder)
        self.added = added

    def lookup(self, name: str) -> DataFrame:
        own = super().lookup(name)
        if name not in self.added:
            return own
        last = own.agg(F.max("line_no")).first()[0] or 0
        first = self.added[name].agg(F.min("line_no")).first()[0] or 0
        return own.unionByName(self.added[name].withColumn("line_no", F.col("line_no") - first + last + 1))

    @cached_property
    def dims(self) -> Dimensions:
        return Dimensions.load(self, cache=True)


def _loaded_codes(insta: DataFrame) -> DataFrame:
    """Payment code of each platform-one order, from the copy that a load takes of each file."""
    copy = F.min(F.struct("line_no", INSTA.payment_code().alias("code"))).alias("copy")
    return insta.filter(INSTA.valid()).groupBy(F.col("export_file").alias("file"), F.col(INSTA.order_id).alias("order")).agg(copy)


def name_payment_methods(orders: DataFrame, insta: DataFrame, dims) -> DataFrame:
    """Stored ``orders`` without a payment method, with the method that their code resolves to now.

    ``orders`` need their ``export_file``; ``insta`` are the raw platform-one exports.
    An empty platform-two code counts as none.
    """
    columns = orders.columns
    resolved = payment_method(_loaded_codes(insta), F.col("copy.code"), dims, out="method").filter("method != ''")
    same_order = (F.col("export_file") == F.col("file")) & F.col("pedidoId").eqNullSafe(F.col("order"))
    one = orders.filter(F.col("plataforma") == INSTA.name).join(resolved.select("file", "order", "method"), same_order, "left")
    one = one.withColumn("forma_pagamento", F.coalesce("method", F.lit(""))).select(*columns)

    two = payment_method(orders.filter(F.col("plataforma") == QUERO.name), F.nullif("formaPagamento", F.lit("")), dims)
    paid = F.when(F.col("forma_pagamento") != "", credit_surcharge("total", "forma_pagamento"))
    two = two.withColumn("total_pago_cliente", F.coalesce(paid, "total_pago_cliente")).select(*columns)
    return one.unionByName(two)


def backfill_payment_methods(tables: Tables, warehouse_dir: str) -> None:
    """Give stored orders the payment methods that the lookups of ``tables`` now know."""
    ensure_rdd_checkpoint_dir(tables.spark)
    for name in ORDER_TABLES:
        table = WarehouseTable(tables.spark, f"{warehouse_dir}/{name}")
        unnamed = table.read(ORDER_WITH_FILE).filter(_UNNAMED)
        # read twice below; few orders lack a method
        named = name_payment_methods(unnamed, tables.insta_orders(), tables.dims).checkpoint()
        if not named.filter(_NAMED).isEmpty():
            table.rewrite(lambda stored: stored.filter(_NAMED).unionByName(named))
