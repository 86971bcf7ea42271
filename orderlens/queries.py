"""Named jobs: one function per table, view, check or model report.

Each function takes a SparkSession and the folder holding the raw tables
(`order_lines`, `order_returns`, `inventory_snapshot`, `conversion_funnel`,
`discount_code_sales`, `channel_sales`, `channel_sources`, `family_rules` as
Parquet) and returns a DataFrame.  Jobs that number keys, fit models or write
files run Spark jobs when they are called; the others are lazy.  Files go to a
fresh folder under `orderlens.output.dir`.  Building blocks live in
`orderlens.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import evaluation
from orderlens.plans import cohort, extracts, families, features, identities, kpis, orders, quality, reconcile, retention, rfm, shareable, star
from orderlens.plans.refresh import warehouse_refresh as refresh
from orderlens.sources import reports
from orderlens.sources.outputs import kept, output_dir, saved, saved_csv
from orderlens.sources.tables import Inputs


def _star(spark: SparkSession, base_dir: str) -> star.Star:
    i = Inputs(spark, base_dir)
    return star.Star(i.order_lines, i.order_returns)


# --- ingest and order grain -------------------------------------------------

def export_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every export line, typed, with its position in the order.

    Writes the typed lines and, beside them, the quarantined values.
    """
    lines, folder = Inputs(spark, base_dir).order_lines, output_dir(spark, "export")
    saved(orders.export_rejects(lines), folder, "rejects")
    return saved(orders.export_ingest(lines), folder, "lines")


def export_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of export values that are present but do not parse, as written."""
    return saved(orders.export_rejects(Inputs(spark, base_dir).order_lines), output_dir(spark, "export"), "rejects")


def order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order table keyed by order name: latest export file, export count and status, as written."""
    return saved(orders.order_upsert(Inputs(spark, base_dir).order_lines), output_dir(spark, "export"), "orders")


def order_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-grain record with customer key, dates, money and attributes."""
    return orders.order_base(Inputs(spark, base_dir).order_lines)


def returns_by_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned amount and distinct returns per order."""
    return orders.returns_by_order(Inputs(spark, base_dir).order_returns)


def returns_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns naming an order that is not in the export."""
    i = Inputs(spark, base_dir)
    return orders.returns_orphans(i.order_returns, i.order_lines)


def customer_pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """8-hex SHA-256 pseudonym per customer email key."""
    return orders.customer_pseudonyms(orders.order_base(Inputs(spark, base_dir).order_lines))


def customer_email_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose email is written in several ways."""
    return orders.customer_email_variants(Inputs(spark, base_dir).order_lines)


# --- star schema ------------------------------------------------------------

def fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-grain fact table."""
    return _star(spark, base_dir).fact_orders


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension keyed by dense email rank."""
    return _star(spark, base_dir).dim_customers


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar from the first to the last order date."""
    return _star(spark, base_dir).dim_date


def dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipping states with census division, region and market tier."""
    return _star(spark, base_dir).dim_location


def location_shipping_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipping zone of every location."""
    return star.location_shipping_zones(_star(spark, base_dir).dim_location)


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension without tax, fee and junk lines."""
    return _star(spark, base_dir).dim_products


def order_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-item bridge without package protection."""
    return _star(spark, base_dir).order_products


def junk_line_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line names left out of the product dimension."""
    s = _star(spark, base_dir)
    return star.junk_line_names(s.current_lines, s.dim_products)


# --- cohorts and KPIs -------------------------------------------------------

def orders_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order month, cohort month and day-precise month offset per order."""
    s = _star(spark, base_dir)
    return cohort.orders_cohort(s.fact_orders, s.dim_customers)


def fact_orders_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact table with cohort month, elapsed months and months modulo 12, as a new version of it."""
    return saved(_star(spark, base_dir).fact_orders_cohort, output_dir(spark, "fact"), "fact_orders_cohort")


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention by cohort and true elapsed month."""
    return cohort.cohort_retention(_star(spark, base_dir).fact_orders_cohort)


def cohort_retention_mod12(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention by cohort and month offset modulo 12."""
    return cohort.cohort_retention_mod12(_star(spark, base_dir).fact_orders_cohort)


def customer_ltv_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, running revenue and lifetime value per cohort and elapsed month."""
    s = _star(spark, base_dir)
    return cohort.customer_ltv_by_cohort(s.fact_orders_cohort, s.dim_customers)


def customer_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.customer_kpis(_star(spark, base_dir).dim_customers)


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.monthly_revenue(_star(spark, base_dir).fact_orders)


def order_behavior_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.order_behavior_metrics(_star(spark, base_dir).fact_orders)


def geographic_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.geographic_performance(_star(spark, base_dir).fact_orders)


def monthly_active_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.monthly_active_customers_approx(_star(spark, base_dir).fact_orders)


def state_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.state_customers_approx(_star(spark, base_dir).fact_orders)


def discount_code_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.discount_code_usage(_star(spark, base_dir).fact_orders)


def discount_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export discount-code use per code against the sales-by-discount-code report."""
    usage = kpis.discount_code_usage(_star(spark, base_dir).fact_orders)
    report = reports.load_discount_code_sales(Inputs(spark, base_dir).table("discount_code_sales"))[0]
    return kpis.discount_reconciliation(usage, report)


def funnel_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly funnel stage rates and conversion beside the export's orders per month."""
    funnel = reports.load_conversion_funnel(Inputs(spark, base_dir).table("conversion_funnel"))[0]
    return kpis.funnel_conversion(funnel, _star(spark, base_dir).fact_orders)


def inventory_health(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    return kpis.inventory_health(i.inventory_snapshot, _star(spark, base_dir).dim_products)


# --- checks -----------------------------------------------------------------

def grain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.grain_check(_star(spark, base_dir).fact_orders)


def orders_without_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orders_without_customer(_star(spark, base_dir).fact_orders)


def orders_outside_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return quality.orders_outside_calendar(s.fact_orders, s.dim_date)


def duplicate_customer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_customer_keys(_star(spark, base_dir).dim_customers)


def duplicate_date_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_date_keys(_star(spark, base_dir).dim_date)


def orphan_customer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return quality.orphan_customer_keys(s.fact_orders, s.dim_customers)


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    return quality.revenue_reconciliation(s.fact_orders, s.lines)


def duplicate_fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_fact_orders(_star(spark, base_dir).fact_orders)


def warehouse_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _star(spark, base_dir)
    s.use(fact_orders=kept(s.fact_orders.select(*quality.CHECKED_COLUMNS)))  # nearly every check reads it
    return quality.warehouse_validation(s.fact_orders, s.dim_customers, s.dim_date, s.lines)


# --- product families and rules ---------------------------------------------

def family_rules_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules in evaluation order with their validity and first problem."""
    from orderlens.functions.families import validate_rules

    return validate_rules(Inputs(spark, base_dir).family_rules)


def product_family_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product family (or exclusion) of every current export line."""
    i = Inputs(spark, base_dir)
    return families.product_family_lines(i.order_lines, i.family_rules)


# --- customers: RFM and the zero-spend cohort --------------------------------

def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.order_base(Inputs(spark, base_dir).order_lines)


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return rfm.customer_rfm(_orders(spark, base_dir))


def zero_dollar_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.zero_dollar_customers(_orders(spark, base_dir))


def zero_dollar_cohort_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.zero_dollar_cohort_profile(_orders(spark, base_dir))


def zero_cohort_discount_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.zero_cohort_discount_buckets(_orders(spark, base_dir))


def zero_cohort_top_families(spark: SparkSession, base_dir: str) -> DataFrame:
    i = Inputs(spark, base_dir)
    lines = families.product_family_lines(i.order_lines, i.family_rules)
    return rfm.zero_cohort_top_families(orders.order_base(i.order_lines), lines)


def repeat_rate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.repeat_rate_summary(rfm.customer_rfm(_orders(spark, base_dir)))


def paying_customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.paying_customer_rfm(rfm.customer_rfm(_orders(spark, base_dir)))


def rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.rfm_features(rfm.paying_customer_rfm(rfm.customer_rfm(_orders(spark, base_dir))))


def rfm_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.rfm_histograms(rfm.paying_customer_rfm(rfm.customer_rfm(_orders(spark, base_dir))))


# --- modelling table, split and evaluation -----------------------------------

def _modelling(spark: SparkSession, base_dir: str, literal: bool = False, store: bool = False) -> features.Modelling:
    i = Inputs(spark, base_dir)
    return features.Modelling(i.order_lines, i.family_rules, literal, store)


def first_order_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leakage-safe features of each customer's first order, with the repeat label, as written."""
    return saved(_modelling(spark, base_dir).features, output_dir(spark, "modelling"), "first_order_features")


def first_order_features_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-order features as earliest non-null values over all orders."""
    return _modelling(spark, base_dir, literal=True).features


def modelling_population_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _modelling(spark, base_dir)
    return features.modelling_population_counts(m.orders, m.features)


def majority_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.majority_baseline(_modelling(spark, base_dir).features)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.stratified_split(_modelling(spark, base_dir).features)


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.stratified_folds(_modelling(spark, base_dir).features)


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.class_weights(features.stratified_split(_modelling(spark, base_dir).features))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of first-order value as a repeat score."""
    return evaluation.roc_auc(_modelling(spark, base_dir).features, "first_order_value", "repeat")


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average precision of first-order value as a repeat score."""
    return evaluation.average_precision(_modelling(spark, base_dir).features, "first_order_value", "repeat")


def roc_pr_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC and precision-recall points of first-order value as a repeat score."""
    return evaluation.roc_pr_curves(_modelling(spark, base_dir).features, "first_order_value", "repeat")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discount use on the first order as a repeat prediction."""
    return evaluation.confusion_matrix(_modelling(spark, base_dir).features, "repeat", "discount_used")


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification report of discount use on the first order as a repeat prediction."""
    return evaluation.classification_report(confusion_matrix(spark, base_dir))


# --- repeat purchases and campaigns -------------------------------------------

def second_order_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kaplan-Meier share of paying customers with a second order, by day since the first."""
    base = _orders(spark, base_dir)
    return retention.second_order_timing(base, rfm.paying_customer_rfm(rfm.customer_rfm(base)))


def comp_to_paid_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers who started with a free order, and their first paid one."""
    return retention.comp_to_paid_conversion(_orders(spark, base_dir))


def lifecycle_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paying customers moving between recent, lapsed and repeat buyers, month by month."""
    base = _orders(spark, base_dir)
    return retention.lifecycle_flow(base, rfm.paying_customer_rfm(rfm.customer_rfm(base)))


def second_order_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products of the second order by those of the first, to choose what to offer after a purchase."""
    lines = Inputs(spark, base_dir).order_lines
    base = orders.order_base(lines)
    return retention.second_order_products(base, rfm.paying_customer_rfm(rfm.customer_rfm(base)), orders.current_lines(lines))


def first_order_repeat_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeat rate by each value of each first-order attribute, with a chi-square test per attribute."""
    return features.first_order_repeat_rates(_modelling(spark, base_dir).features)


def customer_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind each customer email, recognised by shared phone numbers."""
    return identities.customer_identities(Inputs(spark, base_dir).order_lines)


def product_repeat_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers, rebuyers and returning starters per product category."""
    s = _star(spark, base_dir)
    return retention.product_repeat_purchase(s.fact_orders, s.order_products)


def campaign_audiences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact lists of the retention campaigns; writes a file for each, and copies with pseudonyms."""
    base, folder = _orders(spark, base_dir), output_dir(spark, "campaigns")
    audiences = saved(retention.campaign_audiences(base, rfm.paying_customer_rfm(rfm.customer_rfm(base))), folder, "audiences")
    retention.write_audiences(audiences, folder)
    return audiences


# --- reports and reconciliation -------------------------------------------------

def report_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All views of the management report as one long table; writes each in its stated order."""
    i = Inputs(spark, base_dir)
    funnel, folder, tables = reports.load_conversion_funnel(i.table("conversion_funnel"))[0], output_dir(spark, "report"), _star(spark, base_dir)
    for name in ("orders", "dim_customers", "fact_orders_cohort"):  # read by several views
        tables.materialize(name, f"{folder}/tables/{name}")
    tables.use(fact_orders=tables.fact_orders_cohort.select(*star.FACT_COLUMNS))
    return extracts.write_extracts(extracts.report_extracts(tables, i.inventory_snapshot, funnel), f"{folder}/views")


def channel_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export orders and revenue per sales channel beside the sales-by-channel report."""
    i = Inputs(spark, base_dir)
    return reconcile.channel_reconciliation(i.order_lines, i.table("channel_sources"), reports.load_channel_sales(i.table("channel_sales"))[0])


def refund_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunds in the export beside the returns report, order by order."""
    i = Inputs(spark, base_dir)
    return reconcile.refund_reconciliation(i.order_lines, i.order_returns)


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each export file changed the revenue already reported for a month."""
    return reconcile.revenue_restatement(Inputs(spark, base_dir).order_lines)


def shareable_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export without contact details and product names, as written to a folder that can be passed on."""
    i = Inputs(spark, base_dir)
    return saved(shareable.shareable_export(i.order_lines, i.family_rules), output_dir(spark, "shareable"), "order_lines")


def warehouse_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the newest export file to the stored warehouse of the earlier ones; the orders that it changed."""
    i = Inputs(spark, base_dir)
    return refresh(i.order_lines, i.order_returns)


# --- typed report loads ------------------------------------------------------

def _loaded(spark: SparkSession, base_dir: str, report: str, load) -> DataFrame:
    """Write the accepted rows, typed, and the rejected ones with their reason; return the accepted."""
    accepted, rejected = load(Inputs(spark, base_dir).table(report))
    folder = output_dir(spark, report)
    saved(rejected, folder, "rejected")
    return saved(accepted, folder, "accepted")


def conversion_funnel_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows of the monthly funnel (month as primary key)."""
    return _loaded(spark, base_dir, "conversion_funnel", reports.load_conversion_funnel)


def discount_code_sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows of the sales-by-discount-code report."""
    return _loaded(spark, base_dir, "discount_code_sales", reports.load_discount_code_sales)


def channel_sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows of the sales-by-channel report."""
    return _loaded(spark, base_dir, "channel_sales", reports.load_channel_sales)


def inventory_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows of the inventory report."""
    return _loaded(spark, base_dir, "inventory_snapshot", reports.load_inventory)


def report_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value that keeps a row of the four reports from being loaded.

    Writes the whole rejected rows with all their problems, so that they can be corrected.
    """
    i, folder, listed = Inputs(spark, base_dir), output_dir(spark, "report-rejects"), None
    for report in reports.REPORTS:
        problems = reports.listed_problems(report, saved(reports.rejected_rows(report, i.table(report)), folder, report))
        listed = listed.union(problems) if listed else problems
    return listed


# --- segmentation -------------------------------------------------------------


# --- repeat-purchase classifier ---------------------------------------------

def _classifier(spark: SparkSession, base_dir: str, store: bool = False):
    from orderlens.plans.classifier import RepeatClassifier

    return RepeatClassifier(_modelling(spark, base_dir, store=store))


def repeat_logreg_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold CV and held-out AUC / AP of the balanced L2 logistic model."""
    from orderlens.plans.classifier import LOGREG

    return _classifier(spark, base_dir).quality_frame(LOGREG)


def repeat_forest_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold CV and held-out AUC / AP of the balanced random forest."""
    from orderlens.plans.classifier import FOREST

    return _classifier(spark, base_dir).quality_frame(FOREST)


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic coefficients and forest importances per encoded feature."""
    return _classifier(spark, base_dir).feature_importances()


def repeat_oof_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold repeat probabilities of both models for every modelling customer.

    Writes them as a file with the emails and as one with pseudonyms.
    """
    from orderlens.plans.classifier import pseudonymised_predictions

    folder = output_dir(spark, "predictions")
    predictions = saved(_classifier(spark, base_dir).out_of_fold(), folder, "predictions")
    saved_csv(predictions, folder, "repeat_predictions")
    saved_csv(pseudonymised_predictions(predictions), folder, "repeat_predictions_pseudonymized")
    return predictions


def classifier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    from orderlens.plans.classifier import classifier_summary as summary

    return summary(_classifier(spark, base_dir, store=True))


def classifier_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole classifier job; writes its files to a fresh output folder."""
    from orderlens.plans.classifier import run_classifier

    i = Inputs(spark, base_dir)
    return run_classifier(i.order_lines, i.family_rules, output_dir(spark, "classifier"))


def warehouse_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the whole warehouse to a fresh output folder; list what was written."""
    from orderlens.plans.build import build_warehouse

    i = Inputs(spark, base_dir)
    return build_warehouse(i.order_lines, i.order_returns, i.inventory_snapshot,
                           output_dir(spark, "warehouse"))
