"""Registry of CLI jobs. Each job's function name is its subcommand."""

from lastword.models import (
    categories,
    elasticity,
    forecast,
    lost_sales,
    seasons,
    stockout,
)
from lastword.plans import (
    catalog,
    comments,
    configured,
    formats,
    history,
    incremental,
    intake,
    retirement,
    run_report,
    sampling,
    snapshots,
    upkeep,
)
from lastword.quality import (
    conflicts,
    consistency,
    loads,
    profile,
    sketches,
    validation,
    verification,
)
from lastword.reports import demand, pricing, regions, sales, stock, suppliers
from lastword.sources import views
from lastword.streaming import current, monitors, positions

JOBS = (
    snapshots.current_snapshots_run,
    snapshots.inventory_current,
    snapshots.location_current,
    snapshots.passenger_current,
    snapshots.price_current,
    snapshots.product_current,
    snapshots.product_market_price_current,
    snapshots.promotion_current,
    snapshots.sales_current,
    snapshots.supplier_current,
    snapshots.employee_count_current,
    snapshots.cash_register_count_current,
    snapshots.location_area_current,
    catalog.publish_to_catalog,
    incremental.refresh_snapshots,
    incremental.publish_release,
    incremental.publish_new_deliveries,
    intake.take_in_deliveries,
    intake.intake_ledger,
    retirement.retire_delisted_products,
    retirement.archived_rows,
    retirement.blocked_rows,
    run_report.run_history,
    configured.configured_snapshot,
    formats.publish_csv_feed,
    formats.publish_drifting_feed,
    formats.single_file_publish,
    views.feed_views_sql,
    views.price_locations,
    upkeep.merge_files,
    upkeep.stored_rows,
    upkeep.sales_upsert,
    upkeep.inventory_partition_refresh,
    upkeep.withdraw_loads,
    upkeep.reinstate_loads,
    upkeep.price_delivery_rollback,
    upkeep.inventory_history_compaction,
    upkeep.expendable_folders,
    history.sales_as_of_backfill,
    history.sales_snapshot_changes,
    history.product_history,
    history.location_history,
    sampling.sales_key_sample,
    comments.comments_daily_run,
    comments.stage_comments,
    comments.store_unique_authors,
    comments.store_average_upvotes,
    comments.unique_authors,
    comments.average_upvotes,
    comments.approx_unique_authors,
    validation.sales_validation,
    verification.snapshot_verification,
    profile.feed_key_audit,
    profile.feed_column_profile,
    loads.load_volume_anomalies,
    loads.key_spelling_variants,
    loads.blanked_values,
    conflicts.sales_tie_conflicts,
    conflicts.sales_restatements,
    conflicts.price_types_lost,
    consistency.orphan_references,
    consistency.sales_delivery_gaps,
    consistency.promotion_sales_reconciliation,
    consistency.sales_price_outliers,
    sketches.approx_keys_by_load_month,
    sketches.approx_delivery_lag,
    sketches.approx_hot_keys,
    sales.sales_enriched,
    sales.sales_by_category_as_known,
    sales.margin_rollup,
    sales.product_abc_classes,
    regions.top_products_by_region,
    regions.revenue_per_passenger,
    regions.region_productivity,
    pricing.price_timeline,
    pricing.sales_at_list_price,
    pricing.market_price_gap,
    pricing.promotion_uplift,
    stock.daily_stock_positions,
    stock.stockout_spells,
    stock.implied_stock_receipts,
    stock.stock_cover,
    stock.reorder_proposals,
    stock.stock_transfer_proposals,
    suppliers.supplier_groups,
    demand.weekly_demand_series,
    demand.smoothed_demand,
    forecast.demand_forecast,
    stockout.stockout_risk,
    lost_sales.lost_sales_estimate,
    elasticity.price_elasticity,
    seasons.product_season_clusters,
    categories.product_category_suggestions,
    current.follow_snapshot,
    current.follow_daily_revenue,
    current.stored_daily_revenue,
    current.follow_sold_out_days,
    current.stored_sold_out_days,
    positions.follow_stock_on_hand,
    positions.stored_stock_on_hand,
    monitors.follow_load_volumes,
    monitors.stored_load_volumes,
    monitors.follow_comment_stats,
    monitors.stored_comment_stats,
)
