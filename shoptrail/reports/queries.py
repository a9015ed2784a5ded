"""Report entry points that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.actions import read_hits
from shoptrail.plans.catalogue import get_current_products
from shoptrail.plans.journey import (
    read_journey,
    read_labelled_actions,
    read_labelled_events,
)
from shoptrail.plans.orders import build_orders
from shoptrail.reports import (
    credit,
    discovery,
    flows,
    marketing,
    navigation,
    products,
    visitors,
)
from shoptrail.settings import DEFAULTS, Settings
from shoptrail.sources.export import product_feed, web_events
from shoptrail.sources.tables import save_table


def discovery_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize activity volume by discovery method.

    Counts journey rows, sessions and visitors per method. A session with multiple methods is
    counted under each.
    """
    return discovery.volume(
        read_labelled_events(spark, data_dir, settings), weight="entries"
    )


def discovery_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the sessions that reach each of the six funnel steps, by discovery method.

    Steps are counted independently, so a later step can have more sessions than an earlier one.
    """
    return discovery.step_sessions(read_labelled_events(spark, data_dir, settings))


def discovery_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank discovery methods by view-to-purchase conversion rate.

    The rate is purchasing sessions divided by product-viewing sessions. Methods with equal rates
    share a rank.
    """
    return discovery.conversion(read_labelled_events(spark, data_dir, settings))


def discovery_revenue_per_unit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute journey revenue per unit and per purchasing session, by discovery method.

    Only purchase rows are included, but each still carries the revenue of its entire order.
    Use `order_revenue_by_discovery` to count each order once.
    """
    return discovery.revenue_per_unit(read_journey(spark, data_dir, settings))


def discovery_weekly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly product views and conversion rates by discovery method.

    Weeks begin on Monday in UTC. Each row also includes the previous week's rate and a running
    total of purchasing sessions.
    """
    return discovery.weekly_trend(read_labelled_events(spark, data_dir, settings))


def dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `dashboard_cube`: funnel counts for every combination of the dashboard's filters.

    Distinct session counts are not additive, so all totals are precomputed. The `rolled_up` bitmask
    uses 8, 4, 2 and 1 for totals over method, device, region and channel, distinguishing rollups
    from null dimension values.
    """
    cube = discovery.filter_cube(read_journey(spark, data_dir, settings))
    return save_table(cube, output_dir, "dashboard_cube")


def product_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the funnel for each product, by discovery method.

    Counts sessions per step. Missing and placeholder SKUs are excluded.
    """
    return products.funnel_by_product(read_labelled_actions(spark, data_dir, settings))


def category_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the funnel for each product category, with subtotals, by discovery method.

    Products are grouped by the first two levels of their current category path, defaulting to
    `(unknown)`. A row with a null `level_2` is the subtotal for its `level_1`.
    """
    catalogue = get_current_products(product_feed(spark, data_dir))
    return products.build_category_funnel(
        read_labelled_actions(spark, data_dir, settings), catalogue
    )


def top_products_by_discovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten best-selling products for each discovery method.

    Products are ranked by purchasing sessions. `sku_share` is the fraction of a product's sales
    attributed to the method.
    """
    return products.best_sellers(read_labelled_actions(spark, data_dir, settings))


def cross_sell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product.

    Orders are identified by transaction id across all shards. `confidence` is the fraction of the
    product's orders that contain the paired product, and `lift` divides that by the fraction of all
    orders that contain it.
    """
    return products.find_co_purchased_products(web_events(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar products for each product, based on co-views.

    Uses cosine similarity between the sets of visits that viewed each product. Visits of any length
    and from all shards are included.
    """
    return products.find_co_viewed_products(web_events(spark, data_dir))


def saved_item_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count wishlist and basket additions by purchase outcome.

    A saved item is `bought` if purchased later in the same visit, `recovered` if the visitor
    purchases it in another visit within a week, and `abandoned` otherwise.
    """
    return products.count_saved_item_outcomes(read_hits(spark, data_dir, settings))


def landing_channel_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize listing and product landings and their conversion by channel and campaign.

    Counts the sessions with each landing type, and how many of them include any purchase.
    """
    return marketing.count_landings_by_channel(read_hits(spark, data_dir, settings))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bounces, purchases and revenue by landing page.

    The landing page is the URL of a visit's first session start, without query string or fragment.
    A visit is a bounce unless it has page views at two distinct timestamps. Includes all shards.
    """
    return marketing.summarize_landing_pages(web_events(spark, data_dir))


def campaign_promotion_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify campaigns with below-average conversion after a promotion click.

    Uses the journey rows attributed to a promotion, and compares each campaign's ratio of
    purchasing to viewing sessions with the overall rate.
    """
    return marketing.promotion_conversion_by_campaign(
        read_journey(spark, data_dir, settings)
    )


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize views, clicks and post-click purchases for each on-site promotion.

    Counts visits across all shards. Any purchase after a visit's first click on a promotion is
    attributed to that promotion.
    """
    return marketing.summarize_promotions(web_events(spark, data_dir))


def search_term_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize product views and purchases by site search term.

    Terms are normalized for case and whitespace. All views and purchases from a visit's first
    search for a term onward are attributed to that term. Includes all shards.
    """
    return marketing.summarize_search_terms(web_events(spark, data_dir))


def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abandoned search terms and the terms that visitors try next.

    A refinement is a search for another term before any product is clicked or viewed. Frequent
    refinements suggest missing synonyms or spelling corrections. Includes all shards.
    """
    return marketing.find_search_refinements(web_events(spark, data_dir))


def page_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count transitions between the shop's pages.

    A transition is a page view, in any shard, whose referrer is another page of the shop. Query
    strings and fragments are ignored, and `share` is relative to all transitions from the page.
    """
    return navigation.transitions(web_events(spark, data_dir), settings.home_page)


def page_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank pages by their PageRank in the navigation graph.

    Uses the `page_transitions` graph, with edges weighted by transition count and a damping factor
    of 0.85. Scores sum to 1.
    """
    return navigation.compute_page_importance(
        web_events(spark, data_dir), settings.home_page
    )


def page_click_depth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each page's click depth from the home page to identify hard-to-reach products.

    Only observed transitions are used. `via` is the highest-traffic predecessor on a shortest
    path; unreachable pages have no depth.
    """
    return navigation.compute_click_depth(
        web_events(spark, data_dir), settings.home_page
    )


def list_position_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product click-through rates by item list and position.

    Counts item list impressions in visits across all shards. A click is attributed to the position
    of the product's most recent impression in that visit.
    """
    return navigation.count_clicks_by_position(web_events(spark, data_dir))


def sankey_observed_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build Sankey links from observed transitions, including exits.

    A node is a (last-touch method, funnel step) pair. Self-transitions are excluded, and every
    visit ends with a transition to `exit`.
    """
    return flows.count_flow_transitions(read_hits(spark, data_dir, settings))


def ordered_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the ordered view, add-to-basket and purchase funnel, by discovery method.

    Tracks each product within a visit from its first view, and attributes it to the last touch
    before that view.
    """
    return flows.build_view_to_purchase_funnel(read_hits(spark, data_dir, settings))


def checkout_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure basket abandonment before and during checkout, by device.

    Counts the visits across all shards that added to the basket, then began checkout, and then
    purchased.
    """
    return flows.build_checkout_funnel(web_events(spark, data_dir))


def time_to_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the time to first purchase within a visit, by discovery method.

    Time is measured from the visit's first action, and the method is the last touch before the
    purchase. The median and 90th percentile are exact.
    """
    return flows.compute_time_to_purchase(read_hits(spark, data_dir, settings))


def frequent_action_sequences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sequences of up to five actions that occur in at least 2% of visits.

    Actions need not be consecutive. Actions in the same microsecond are unordered, so they do not
    form a sequence.
    """
    return flows.find_frequent_action_sequences(read_hits(spark, data_dir, settings))


def user_discovery_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `visitor_profiles`: each visitor's product discovery profile, for personalization.

    Includes usage counts per method, the most-used and first methods, session and purchase counts,
    and the time of the last action.
    """
    profiles = visitors.build_visitor_profiles(read_hits(spark, data_dir, settings))
    return save_table(profiles, output_dir, "visitor_profiles")


def discovery_cohort_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly cohort retention and buyer counts by first discovery method.

    Cohorts group visitors by first UTC week and first method. `return_rate` is the fraction of the
    cohort that was active at each week offset.
    """
    return visitors.compute_cohort_retention(read_hits(spark, data_dir, settings))


def discovery_paths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the cross-session discovery paths that lead to a first purchase.

    A path is a visitor's last five methods before their first purchase, or their last five overall
    if they never purchased. Consecutive duplicates are collapsed.
    """
    return visitors.aggregate_conversion_paths(read_hits(spark, data_dir, settings))


def identity_stitching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `persons`, which links browsers that share signed-in accounts.

    Browsers belong to the same person if they are transitively connected by shared accounts. The
    smallest browser id in the group becomes the person id.
    """
    return save_table(
        visitors.resolve_identities(web_events(spark, data_dir)), output_dir, "persons"
    )


def attribution_rule_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare same-microsecond attribution with last-touch attribution.

    Counts journey rows per step and label pair. `share` is the fraction of each exact-match label's
    rows that would be assigned to each last-touch label.
    """
    return credit.compare_attribution_rules(read_hits(spark, data_dir, settings))


def order_revenue_by_discovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute deduplicated revenue, order value and revenue per unit by discovery method.

    Each order in `clean_orders` is counted once and attributed to the last touch of its visit.
    """
    orders = build_orders(web_events(spark, data_dir), settings)
    return credit.aggregate_revenue_by_last_touch(
        orders, read_hits(spark, data_dir, settings)
    )


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute orders using first-touch, last-touch, linear and time-decay models.

    Each model allocates an order once across its visitor's discovery actions, in any session within
    a 30-day lookback window. Time decay has a one-week half-life. Orders without such actions are
    attributed to navigation.
    """
    orders = build_orders(web_events(spark, data_dir), settings)
    return credit.compute_multi_touch_attribution(
        orders, read_hits(spark, data_dir, settings)
    )


def person_journey(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `person_orders`: orders attributed to discovery actions across all a buyer's browsers.

    Identities are resolved as in `identity_stitching`. Each order has one row per method used in
    the preceding 30 days, with its share of touches, or a single navigation row if there are none.
    """
    events = web_events(spark, data_dir)
    hits = read_hits(spark, data_dir, settings)
    person_orders = credit.compute_person_attribution(
        build_orders(events, settings), hits, visitors.resolve_identities(events)
    )
    return save_table(person_orders, output_dir, "person_orders")
