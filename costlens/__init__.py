"""Per-query cost attribution for metered SQL warehouses, on Spark."""

from costlens.config import CostingConfig
from costlens.loads.accounts import load_accounts
from costlens.loads.concurrent import Loader
from costlens.loads.feed import ChangeFeed
from costlens.loads.incremental import load_increment
from costlens.loads.manifest import ManifestedFolders
from costlens.loads.mart import DailyCosts
from costlens.loads.metering_manifest import ManifestedInputs, MeteringManifest
from costlens.loads.readmit import readmit
from costlens.loads.restate import backfill, upsert
from costlens.loads.retention import expire
from costlens.loads.store import CostStore
from costlens.loads.upkeep import compact
from costlens.plans.costing import Costing
from costlens.session import build_session
from costlens.sources.accounts import HistoryFolders, HistoryTables
from costlens.sources.bucketed import BucketedHistory
from costlens.sources.schemas import SchemaError
from costlens.sources.screening import SCREENED_HISTORY
from costlens.sources.tables import BillingInputs, SomeAccounts

__all__ = [
    "SCREENED_HISTORY",
    "BillingInputs",
    "BucketedHistory",
    "ChangeFeed",
    "CostStore",
    "Costing",
    "CostingConfig",
    "DailyCosts",
    "HistoryFolders",
    "HistoryTables",
    "Loader",
    "ManifestedFolders",
    "ManifestedInputs",
    "MeteringManifest",
    "SchemaError",
    "SomeAccounts",
    "backfill",
    "build_session",
    "compact",
    "expire",
    "load_accounts",
    "load_increment",
    "readmit",
    "upsert",
]
