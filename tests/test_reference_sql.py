"""Each query against its reference SQL, over the small tables and the odd-row tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import diff, norm_rows, run_sql
from tests.conftest import data_root
from tradewell.plans import (arrivals, attribution, audits, catalog, events, facts, fees, geo, history, journeys, operations, orders, parcels,
                             payments, rates, reports, tracking)

SQL_DIR = Path(tracking.__file__).parent / "sql"

JOBS = {
    "attribute_orders_to_campaigns": lambda spark, src_dir: attribution.attribute_orders_to_campaigns(spark, src_dir).drop("tot_gmv"),
    "reconcile_order_payments": audits.reconcile_order_payments,
    "funnel_by_campaign": journeys.funnel_by_campaign,
    "build_order_line_history": history.build_order_line_history,
    "estimate_arrivals": arrivals.estimate_arrivals,
    "audit_references": audits.audit_references,
    "fulfilment_stage_times": audits.fulfilment_stage_times,
    "tax_status": facts.tax_status,
    "current_order_lines": orders.current_order_lines,
    "merge_order_header_snapshot": orders.merge_order_header_snapshot,
    "order_item_rollup": orders.order_item_rollup,
    "latest_parcel_per_order": parcels.latest_parcel_per_order,
    "parcel_goods_value": parcels.parcel_goods_value,
    "build_parcel_order_times": parcels.build_parcel_order_times,
    "parcel_tracking_times": parcels.parcel_tracking_times,
    "build_exch_rate_dim": rates.build_exch_rate_dim,
    "convert_line_amounts_to_cny": rates.convert_line_amounts_to_cny,
    "allocate_exact_fees": fees.allocate_exact_fees,
    "allocate_ds_parcel_fees": fees.allocate_ds_parcel_fees,
    "gmv_per_line": fees.gmv_per_line,
    "gmv_by_order_day": fees.gmv_by_order_day,
    "build_payment_records": payments.build_payment_records,
    "build_topup_records": payments.build_topup_records,
    "build_order_operations": operations.build_order_operations,
    "build_item_milestones": operations.build_item_milestones,
    "flag_private_ips": geo.flag_private_ips,
    "geolocate_ips": geo.geolocate_ips,
    "export_unresolved_ips": geo.export_unresolved_ips,
    "extract_event_params": events.extract_event_params,
    "build_category_dim": catalog.build_category_dim,
    "trending_product_stats": catalog.trending_product_stats,
    "native_ds_line_pairs": reports.native_ds_line_pairs,
    "latest_tracking_snapshot": tracking.latest_tracking_snapshot,
    "join_tracking_to_parcels": tracking.join_tracking_to_parcels,
    "sequence_tracking_events": tracking.sequence_tracking_events,
    "summarize_waybills": tracking.summarize_waybills,
    "waybill_latest_event": tracking.waybill_latest_event,
    "waybill_timeline": tracking.waybill_timeline,
    "check_event_sequences": tracking.check_event_sequences,
    "control_totals": tracking.control_totals,
    "profile_tracking_cardinality": tracking.profile_tracking_cardinality,
    "profile_tracking_blanks": tracking.profile_tracking_blanks,
    "profile_tracking_duplicates": tracking.profile_tracking_duplicates,
    "profile_waybill_conflicts": tracking.profile_waybill_conflicts,
    "profile_event_times": tracking.profile_event_times,
    "profile_waybill_sizes": tracking.profile_waybill_sizes,
    "profile_routes": tracking.profile_routes,
    "top_routes_per_size_class": tracking.top_routes_per_size_class,
    "sample_waybills": tracking.sample_waybills,
    "top_tracking_positions": tracking.top_tracking_positions,
    "scan_residual_pii": tracking.scan_residual_pii,
}

CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def table_dirs() -> list[str]:
    root = data_root()
    dirs = [f"{root}/sf0.001"]
    odd = Path(root) / "odd"
    if odd.exists():
        dirs.append(str(odd))
    return dirs


@pytest.mark.parametrize("src_dir", table_dirs(), ids=lambda d: Path(d).name)
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, src_dir):
    assert name in JOBS, f"no job registered for {name}"
    cols, expected = run_sql(src_dir, (SQL_DIR / f"{name}.sql").read_text())
    df = JOBS[name](spark, src_dir)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = norm_rows(df.collect())
    assert got == expected, diff(expected, got)
