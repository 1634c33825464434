"""Customer analytics for an online shop's orders and clickstream, on Apache Spark."""

from tillroll.session import build_session
from tillroll.sources.sales import Sales
from tillroll.sources.shop import Shop
from tillroll.storage.scratch import scratch_scope
from tillroll.storage.warehouse import Warehouse

__all__ = ["Sales", "Shop", "Warehouse", "build_session", "scratch_scope"]
