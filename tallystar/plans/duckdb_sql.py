"""DuckDB statements that restate what the sales jobs compute.

They run over the source tables registered as views under their own names
(``sale_extract``) and serve as independent cross-checks of the Spark plans
in the test suite. DuckDB divides decimals in floating point, so exact
half-away-from-zero quotients are written with integer arithmetic.
"""

from __future__ import annotations

# White space removed by trimming, as an RE2 character class.
_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _div_round(n: str, d: str, places: int, n_scale: int, d_scale: int) -> str:
    """round(n / d, places) half away from zero, null when d is 0, exact.

    n and d are decimals with n_scale and d_scale places; both are scaled to
    integers and the quotient is rounded in integer arithmetic.
    """
    up = places + d_scale - n_scale
    num = f"(cast(({n}) * {10 ** n_scale} as hugeint) * {10 ** max(up, 0)})"
    den = f"(cast(({d}) * {10 ** d_scale} as hugeint) * {10 ** max(-up, 0)})"
    q = f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"
    return f"(case when ({d}) = 0 then null else cast(cast({q} as double) / {10 ** places} as decimal(38,{places})) end)"


_STATUS = _trim("order_status")

KEPT_ROWS_CTE = """
kept as (
  select * exclude (rn) from (
    select *, row_number() over (partition by sale_id order by ingested_at, extract_file, line_no) as rn
    from sale_extract where sale_id is not null
  ) where rn = 1
)"""

_TEXT = {c: _trim(c) for c in [
    "customer_name", "city", "product_name", "category", "subcategory",
    "seller_name", "seller_team", "channel", "order_status",
]}

TYPED_CTE = KEPT_ROWS_CTE + f""",
typed0 as (
  select sale_id,
    case when regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_strptime(sale_date, '%Y-%m-%d')::date end as sale_date,
    cast(trunc(try_cast(customer_id as decimal(38,10))) as bigint) as customer_id,
    {_TEXT['customer_name']} as customer_name,
    coalesce(nullif({_trim('customer_segment')}, ''), 'Unknown') as customer_segment,
    {_TEXT['city']} as city,
    upper({_trim('state')}) as state,
    array_to_string(list_transform(regexp_extract_all({_trim('region')}, '(\\p{{L}}+|\\P{{L}}+)'),
        lambda r: upper(r[1]) || lower(r[2:])), '') as region,
    cast(trunc(try_cast(region_id as decimal(38,10))) as bigint) as region_id,
    cast(trunc(try_cast(product_id as decimal(38,10))) as bigint) as product_id,
    {_TEXT['product_name']} as product_name,
    {_TEXT['category']} as category,
    {_TEXT['subcategory']} as subcategory,
    try_cast(unit_price as decimal(18,6)) as unit_price,
    cast(trunc(try_cast(quantity as decimal(38,10))) as integer) as quantity,
    try_cast(discount_pct as decimal(10,6)) as discount_pct,
    try_cast(unit_cost as decimal(18,6)) as unit_cost,
    cast(trunc(try_cast(seller_id as decimal(38,10))) as bigint) as seller_id,
    {_TEXT['seller_name']} as seller_name,
    {_TEXT['seller_team']} as seller_team,
    {_TEXT['channel']} as channel,
    {_TEXT['order_status']} as order_status,
    case when lower({_STATUS}) = 'devolvido' then -1 else 1 end as movement_sign,
    lower({_STATUS}) as status_key
  from kept
),
typed1 as (
  select *, cast(quantity * movement_sign as integer) as net_quantity from typed0
),
typed2 as (
  select *, cast(unit_price * net_quantity as decimal(24,6)) as gross_revenue,
    cast(unit_cost * net_quantity as decimal(24,6)) as total_cost from typed1
),
typed3 as (
  select *, cast(gross_revenue * discount_pct as decimal(30,12)) as discount_amount from typed2
),
typed4 as (
  select *, cast(gross_revenue - discount_amount as decimal(30,12)) as net_revenue from typed3
),
typed as (
  select *, cast(net_revenue - total_cost as decimal(30,12)) as gross_profit,
    cast(case when net_revenue = 0 then 0 else
      {_div_round('net_revenue - total_cost', 'net_revenue', 6, 12, 12)} end as decimal(24,6)) as row_margin,
    cast(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) as integer) as date_id
  from typed4
)"""

CLEAN_CTE = TYPED_CTE + """,
clean as (
  select * from typed where status_key is not null and status_key <> 'cancelado'
)"""


def _vote(key: str, src: str) -> str:
    return f"""(select {key} as k, v from (
      select {key}, {src} as v, row_number() over (partition by {key} order by count(*) desc, {src}) as rn
      from clean where {key} is not null and nullif({src}, '') is not null group by {key}, {src}) where rn = 1)"""


def _dimension(name: str, key: str, attrs: dict[str, str]) -> str:
    joins = "\n".join(
        f"  left join {_vote(key, src)} as v{i} on v{i}.k = e.{key}" for i, src in enumerate(attrs.values())
    )
    cols = ", ".join(f"coalesce(v{i}.v, 'Unknown') as {dst}" for i, dst in enumerate(attrs))
    return f"""{name} as (
  select e.{key}, {cols}
  from (select distinct {key} from clean where {key} is not null) e
{joins}
)"""


STAR_CTE = CLEAN_CTE + """,
fact_sales as (
  select sale_id, date_id, customer_id, product_id, seller_id, region_id, channel, order_status,
    cast(round(unit_price, 2) as decimal(12,2)) as unit_price, quantity, net_quantity,
    cast(round(discount_pct, 4) as decimal(8,4)) as discount_pct,
    cast(round(gross_revenue, 2) as decimal(14,2)) as gross_revenue,
    cast(round(discount_amount, 2) as decimal(14,2)) as discount_amount,
    cast(round(net_revenue, 2) as decimal(14,2)) as net_revenue,
    cast(round(unit_cost, 2) as decimal(12,2)) as unit_cost,
    cast(round(total_cost, 2) as decimal(14,2)) as total_cost,
    cast(round(gross_profit, 2) as decimal(14,2)) as gross_profit,
    cast(round(row_margin, 2) as decimal(8,2)) as margin_pct
  from clean
),
""" + ",\n".join([
    _dimension("dim_customer", "customer_id", {"customer_name": "customer_name", "segment": "customer_segment", "city": "city", "state": "state"}),
    _dimension("dim_product", "product_id", {"product_name": "product_name", "category": "category", "subcategory": "subcategory"}),
    _dimension("dim_seller", "seller_id", {"seller_name": "seller_name", "seller_team": "seller_team"}),
    _dimension("dim_region", "region_id", {"region": "region", "state": "state"}),
]) + """,
dim_date as (
  select cast(year(d) * 10000 + month(d) * 100 + day(d) as integer) as date_id, cast(d as date) as date,
    cast(year(d) as smallint) as year, 'Q' || quarter(d) as quarter, cast(month(d) as smallint) as month_number,
    strftime(d, '%B') as month_name, strftime(d, '%Y-%m') as year_month, cast(day(d) as smallint) as day,
    cast(isodow(d) as smallint) as weekday_number, strftime(d, '%A') as weekday_name, isodow(d) >= 6 as is_weekend
  from (select unnest(generate_series(min(sale_date), max(sale_date), interval 1 day)) as d from clean)
)"""


def _with(body: str) -> str:
    return "with " + STAR_CTE + "\n" + body


def _pct(n: str, d: str) -> str:
    """Percent of two 2-place decimal sums, rounded to 2 places."""
    return _div_round(f"({n}) * 100", d, 2, 2, 2)


CLEAN_SALES_SQL = "with " + CLEAN_CTE + """
select sale_id, sale_date, customer_id, customer_name, customer_segment, city, state, region, region_id,
  product_id, product_name, category, subcategory, unit_price, quantity, discount_pct, unit_cost, seller_id,
  seller_name, seller_team, channel, order_status, movement_sign, net_quantity, gross_revenue, discount_amount,
  net_revenue, total_cost, gross_profit, row_margin, date_id
from clean"""
FACT_SALES_SQL = _with("select * from fact_sales")
DIM_CUSTOMER_SQL = _with("select * from dim_customer")
DIM_PRODUCT_SQL = _with("select * from dim_product")
DIM_SELLER_SQL = _with("select * from dim_seller")
DIM_REGION_SQL = _with("select * from dim_region")
DIM_DATE_SQL = _with("select * from dim_date")

EXECUTIVE_KPIS_SQL = _with(f"""
select cast(sum(net_revenue) as decimal(24,2)) as revenue, cast(sum(gross_profit) as decimal(24,2)) as gross_profit,
  cast({_pct('sum(gross_profit)', 'sum(net_revenue)')} as decimal(12,2)) as margin_pct,
  cast(count(distinct sale_id) as bigint) as transactions,
  cast({_div_round('sum(net_revenue)', 'count(distinct sale_id)', 2, 2, 0)} as decimal(24,2)) as avg_ticket
from fact_sales""")

VW_SALES_MONTHLY_SQL = _with(f"""
select d.year, d.month_number, d.month_name, d.year_month,
  cast(sum(net_revenue) as decimal(24,2)) as revenue, cast(sum(gross_profit) as decimal(24,2)) as gross_profit,
  cast(coalesce({_pct('sum(gross_profit)', 'sum(net_revenue)')}, case when sum(net_revenue) = 0 then 0 end) as decimal(12,2)) as margin_pct,
  cast(sum(net_quantity) as bigint) as units, cast(count(distinct sale_id) as bigint) as transactions,
  cast(count(distinct customer_id) as bigint) as active_customers
from fact_sales f join dim_date d using (date_id)
group by all""")
MONTHLY_TREND_SQL = VW_SALES_MONTHLY_SQL

VW_SALES_BY_REGION_SQL = _with("""
select r.region, r.state, cast(sum(net_revenue) as decimal(24,2)) as revenue,
  cast(sum(gross_profit) as decimal(24,2)) as gross_profit, cast(sum(net_quantity) as bigint) as units,
  cast(count(distinct sale_id) as bigint) as transactions
from fact_sales f join dim_region r using (region_id) group by all""")

VW_SALES_BY_CATEGORY_SQL = _with(f"""
select p.category, p.subcategory, cast(sum(net_revenue) as decimal(24,2)) as revenue,
  cast(sum(gross_profit) as decimal(24,2)) as gross_profit, cast(sum(net_quantity) as bigint) as units,
  cast({_div_round('sum(discount_pct) * 100', 'count(discount_pct)', 2, 4, 0)} as decimal(12,2)) as avg_discount_pct
from fact_sales f join dim_product p using (product_id) group by all""")

VW_CUSTOMER_METRICS_SQL = _with("""
select c.customer_id, c.customer_name, c.segment, c.city, c.state,
  cast(sum(net_revenue) as decimal(24,2)) as lifetime_revenue, cast(sum(gross_profit) as decimal(24,2)) as lifetime_profit,
  cast(count(distinct sale_id) as bigint) as transactions, min(d.date) as first_purchase, max(d.date) as last_purchase
from fact_sales f join dim_customer c using (customer_id) join dim_date d using (date_id) group by all""")

TOP_PRODUCTS_SQL = _with("""
select p.product_name, p.category, cast(sum(net_revenue) as decimal(24,2)) as revenue,
  cast(sum(gross_profit) as decimal(24,2)) as gross_profit
from fact_sales f join dim_product p using (product_id) group by all
order by revenue desc nulls last, product_name, category limit 10""")

SELLER_RANKING_SQL = _with("""
select s.seller_name, s.seller_team, cast(sum(net_revenue) as decimal(24,2)) as revenue,
  cast(sum(gross_profit) as decimal(24,2)) as gross_profit, cast(count(distinct sale_id) as bigint) as transactions
from fact_sales f join dim_seller s using (seller_id) group by all""")

YEARLY_GROWTH_SQL = _with(f"""
select year, revenue, cast({_div_round('revenue * 100', 'prev', 2, 2, 2)} - 100 as decimal(12,2)) as yoy_growth_pct
from (select year, revenue, lag(revenue) over (order by year) as prev from (
  select d.year, cast(sum(net_revenue) as decimal(24,2)) as revenue
  from fact_sales f join dim_date d using (date_id) group by all))""")

CHANNEL_PERFORMANCE_SQL = _with(f"""
select channel, cast(sum(net_revenue) as decimal(24,2)) as revenue, cast(sum(gross_profit) as decimal(24,2)) as gross_profit,
  cast({_pct('sum(gross_profit)', 'sum(net_revenue)')} as decimal(12,2)) as margin_pct
from fact_sales group by all""")

_RAW_STATUS = f"lower({_trim('order_status')})"

DEDUP_KEEP_FIRST_SQL = """
select sale_id, arg_min(extract_file, (ingested_at, extract_file, line_no)) as extract_file,
  arg_min(line_no, (ingested_at, extract_file, line_no)) as line_no, count(*) as copies
from sale_extract where sale_id is not null group by sale_id"""

CHECK_NULL_KEYS_SQL = """
select * from (values
  ('sale_id', (select count(*) from sale_extract where sale_id is null)),
  ('customer_id', (select count(*) from sale_extract where customer_id is null)),
  ('product_id', (select count(*) from sale_extract where product_id is null)),
  ('seller_id', (select count(*) from sale_extract where seller_id is null))) t(key_column, null_rows)"""

STATUS_VOCABULARY_SQL = "with " + KEPT_ROWS_CTE + f""",
r as (select order_status, count(*) as raw_rows from sale_extract group by order_status),
k as (select order_status, count(*) as kept_rows from kept group by order_status)
select r.order_status,
  case when r.order_status is null then 'dropped' when {_RAW_STATUS.replace('order_status', 'r.order_status')} = 'cancelado' then 'cancelled'
       when {_RAW_STATUS.replace('order_status', 'r.order_status')} = 'devolvido' then 'returned' else 'sale' end as treatment,
  r.raw_rows, coalesce(k.kept_rows, 0) as kept_rows
from r left join k on r.order_status is not distinct from k.order_status"""

CANCELLATION_RATE_BY_CHANNEL_SQL = "with " + KEPT_ROWS_CTE + f"""
select {_trim('channel')} as channel, count(*) as orders,
  count(*) filter (where {_RAW_STATUS} = 'cancelado') as cancelled,
  count(*) filter (where order_status is null) as no_status,
  (count(*) filter (where {_RAW_STATUS} = 'cancelado'))::double / count(*) as cancel_rate
from kept group by 1"""

LATE_ARRIVALS_REPORT_SQL = """
select extract_file, count(*) as rows, count(*) filter (where d is null) as unparsed_rows,
  count(*) filter (where datediff('day', d, cast(ingested_at as date)) > 7) as late_rows,
  cast(max(datediff('day', d, cast(ingested_at as date))) as integer) as max_delay_days
from (select *, case when regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_strptime(sale_date, '%Y-%m-%d')::date end as d from sale_extract)
group by extract_file"""

DISCOUNT_VS_REVENUE_SQL = _with("""
select discount_pct, cast(sum(net_revenue) as decimal(24,2)) as revenue, count(distinct sale_id) as transactions
from fact_sales group by discount_pct""")

PRICE_VS_PROFIT_SQL = _with("""
select p.product_id, p.product_name, p.category, sum(f.unit_price)::double / count(f.unit_price) as avg_unit_price,
  cast(sum(f.gross_profit) as decimal(24,2)) as gross_profit, cast(sum(f.net_quantity) as bigint) as units
from fact_sales f join dim_product p using (product_id) group by all""")

RETURN_RATE_BY_PRODUCT_SQL = _with(f"""
select p.product_id, p.product_name, p.category,
  count(*) filter (where {_RAW_STATUS.replace('order_status', 'f.order_status')} is distinct from 'devolvido') as sale_rows,
  count(*) filter (where {_RAW_STATUS.replace('order_status', 'f.order_status')} = 'devolvido') as return_rows,
  cast(coalesce(sum(quantity) filter (where {_RAW_STATUS.replace('order_status', 'f.order_status')} is distinct from 'devolvido'), 0) as bigint) as sold_units,
  cast(coalesce(sum(quantity) filter (where {_RAW_STATUS.replace('order_status', 'f.order_status')} = 'devolvido'), 0) as bigint) as returned_units,
  case when coalesce(sum(quantity) filter (where {_RAW_STATUS.replace('order_status', 'f.order_status')} is distinct from 'devolvido'), 0) = 0 then null
    else (coalesce(sum(quantity) filter (where {_RAW_STATUS.replace('order_status', 'f.order_status')} = 'devolvido'), 0))::double
       / sum(quantity) filter (where {_RAW_STATUS.replace('order_status', 'f.order_status')} is distinct from 'devolvido') end as return_rate
from fact_sales f join dim_product p using (product_id) group by all""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with("""
select category, cast(rank as integer) as rank, product_id, product_name, revenue, gross_profit from (
  select *, row_number() over (partition by category order by revenue desc nulls last, product_id) as rank from (
    select p.category, p.product_id, p.product_name, cast(sum(net_revenue) as decimal(24,2)) as revenue,
      cast(sum(gross_profit) as decimal(24,2)) as gross_profit
    from fact_sales f join dim_product p using (product_id) group by all)) where rank <= 5""")

WEEKDAY_SALES_PROFILE_SQL = _with("""
select d.weekday_number, d.weekday_name, d.is_weekend, d.days,
  cast(coalesce(s.revenue, 0) as decimal(24,2)) as revenue, coalesce(s.transactions, 0) as transactions,
  cast(coalesce(s.revenue, 0) as double) / d.days as revenue_per_day
from (select weekday_number, weekday_name, is_weekend, count(*) as days from dim_date group by all) d
left join (select weekday_number, sum(net_revenue) as revenue, count(distinct sale_id) as transactions
           from fact_sales join dim_date using (date_id) group by all) s using (weekday_number)""")

# ---- single steps ------------------------------------------------------------------

_DATE = "case when regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_strptime({c}, '%Y-%m-%d')::date end"
_INT = "cast(trunc(try_cast({c} as decimal(38,10))) as {t})"
_REGION = ("array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
           "lambda r: upper(r[1]) || lower(r[2:])), '')")

PARSE_SALE_DATE_SQL = "with " + KEPT_ROWS_CTE + f"\nselect sale_id, sale_date as sale_date_text, {_DATE.format(c='sale_date')} as sale_date from kept"
COERCE_INTEGERS_SQL = "with " + KEPT_ROWS_CTE + "\nselect sale_id, " + ", ".join(
    _INT.format(c=c, t="integer" if c == "quantity" else "bigint") + f" as {c}"
    for c in ["customer_id", "product_id", "seller_id", "region_id", "quantity"]) + " from kept"
COERCE_NUMERICS_SQL = "with " + KEPT_ROWS_CTE + """
select sale_id, try_cast(unit_price as decimal(18,6)) as unit_price, try_cast(unit_cost as decimal(18,6)) as unit_cost,
  try_cast(discount_pct as decimal(10,6)) as discount_pct from kept"""
TRIM_TEXT_SQL = "with " + KEPT_ROWS_CTE + "\nselect sale_id, " + ", ".join(
    f"{_trim(c)} as {c}" for c in ["customer_name", "customer_segment", "city", "state", "region", "product_name", "category",
                                   "subcategory", "seller_name", "seller_team", "channel", "order_status"]) + " from kept"
NORMALIZE_STATE_SQL = "with " + KEPT_ROWS_CTE + f"\nselect sale_id, state as state_text, upper({_trim('state')}) as state from kept"
NORMALIZE_REGION_SQL = "with " + KEPT_ROWS_CTE + f"\nselect sale_id, region as region_text, {_REGION.format(c=_trim('region'))} as region from kept"
FILL_MISSING_SEGMENT_SQL = "with " + KEPT_ROWS_CTE + f"""
select sale_id, customer_segment as customer_segment_text, coalesce(nullif({_trim('customer_segment')}, ''), 'Unknown') as customer_segment
from kept"""
DROP_CANCELLED_SQL = "with " + KEPT_ROWS_CTE + f"""
select sale_id, order_status from kept where {_RAW_STATUS} is not null and {_RAW_STATUS} <> 'cancelado'"""


def _clean_column(col: str, src: str | None = None) -> str:
    return "with " + CLEAN_CTE + f"\nselect sale_id, {src or col} from clean"


MOVEMENT_SIGN_SQL = _clean_column("movement_sign")
NET_QUANTITY_SQL = _clean_column("net_quantity")
GROSS_REVENUE_SQL = _clean_column("gross_revenue")
DISCOUNT_AMOUNT_SQL = _clean_column("discount_amount")
NET_REVENUE_SQL = _clean_column("net_revenue")
TOTAL_COST_SQL = _clean_column("total_cost")
GROSS_PROFIT_SQL = _clean_column("gross_profit")
ROW_MARGIN_SQL = _clean_column("row_margin")
DATE_KEY_SQL = _clean_column("date_id")
DATE_SPINE_SQL = _with("select date from dim_date")

MODAL_VALUE_SQL = "with " + CLEAN_CTE + """,
votes as (
  select dimension, entity_id, attribute, v, count(v) as votes from (
    select 'dim_customer' as dimension, customer_id as entity_id, unnest(['customer_name', 'segment', 'city', 'state']) as attribute,
      nullif(unnest([customer_name, customer_segment, city, state]), '') as v from clean where customer_id is not null
    union all
    select 'dim_product', product_id, unnest(['product_name', 'category', 'subcategory']),
      nullif(unnest([product_name, category, subcategory]), '') from clean where product_id is not null
    union all
    select 'dim_seller', seller_id, unnest(['seller_name', 'seller_team']), nullif(unnest([seller_name, seller_team]), '')
    from clean where seller_id is not null
    union all
    select 'dim_region', region_id, unnest(['region', 'state']), nullif(unnest([region, state]), '') from clean where region_id is not null
  ) group by all
)
select dimension, entity_id, attribute, coalesce(v, 'Unknown') as value, votes from (
  select *, row_number() over (partition by dimension, entity_id, attribute order by votes desc, v nulls last) as rn from votes
) where rn = 1"""

# ---- measures by month -------------------------------------------------------------

_MONTHLY_SELECT = """select d.year_month, sum(net_revenue) as r, sum(gross_revenue) as g, sum(gross_profit) as p,
  sum(total_cost) as c, sum(net_quantity) as u, count(*) as t, count(distinct customer_id) as k, sum(discount_pct)::double / count(discount_pct) as dsc
from fact_sales f join dim_date d using (date_id) group by all"""


def _monthly_measure(expr: str, name: str) -> str:
    return _with(f"select year_month, {expr} as {name} from ({_MONTHLY_SELECT})")


def _ratio(n: str, d: str) -> str:
    return f"case when {d} = 0 then null else {n}::double / {d}::double end"


REVENUE_SQL = _monthly_measure("cast(r as decimal(24,2))", "revenue")
GROSS_REVENUE_TOTAL_SQL = _monthly_measure("cast(g as decimal(24,2))", "gross_revenue_total")
GROSS_PROFIT_TOTAL_SQL = _monthly_measure("cast(p as decimal(24,2))", "gross_profit_total")
COST_TOTAL_SQL = _monthly_measure("cast(c as decimal(24,2))", "cost_total")
UNITS_SOLD_SQL = _monthly_measure("cast(u as bigint)", "units_sold")
TRANSACTIONS_SQL = _monthly_measure("cast(t as bigint)", "transactions")
ACTIVE_CUSTOMERS_SQL = _monthly_measure("cast(k as bigint)", "active_customers")
AVG_TICKET_SQL = _monthly_measure(_ratio("r", "t"), "avg_ticket")
MARGIN_SQL = _monthly_measure(_ratio("p", "r"), "margin")
AVG_DISCOUNT_SQL = _monthly_measure("dsc", "avg_discount")
REVENUE_PER_CUSTOMER_SQL = _monthly_measure(_ratio("r", "k"), "revenue_per_customer")

CORE_MEASURES_MONTHLY_SQL = _with(f"""
select year_month, category, cast(r as decimal(24,2)) as revenue, cast(g as decimal(24,2)) as gross_revenue_total,
  cast(p as decimal(24,2)) as gross_profit_total, cast(c as decimal(24,2)) as cost_total, cast(u as bigint) as units_sold,
  cast(t as bigint) as transactions, cast(k as bigint) as active_customers, {_ratio('r', 't')} as avg_ticket,
  {_ratio('p', 'r')} as margin, dsc as avg_discount, {_ratio('r', 'k')} as revenue_per_customer
from (select d.year_month, pr.category, sum(net_revenue) as r, sum(gross_revenue) as g, sum(gross_profit) as p,
        sum(total_cost) as c, sum(net_quantity) as u, count(distinct sale_id) as t, count(distinct customer_id) as k,
        sum(discount_pct)::double / count(discount_pct) as dsc
      from fact_sales f join dim_date d using (date_id) join dim_product pr using (product_id) group by all)""")

# ---- period comparisons --------------------------------------------------------------

_MONTHS = """
cal as (select year, quarter, month_number, year_month, year * 12 + month_number - 1 as idx
        from dim_date group by all),
tot as (select d.year * 12 + d.month_number - 1 as idx, sum(net_revenue) as r, sum(gross_profit) as p, count(*) as t
        from fact_sales f join dim_date d using (date_id) group by all),
cmp as (select cal.*, c.r, c.p, c.t, y.r as yr, y.p as yp, y.t as yt, m.r as mr
        from cal left join tot c on c.idx = cal.idx left join tot y on y.idx = cal.idx - 12 left join tot m on m.idx = cal.idx - 1)"""


def _periods(body: str) -> str:
    return "with " + STAR_CTE + "," + _MONTHS + "\n" + body


def _change(c: str, p: str) -> str:
    return f"case when {p} is null or {p} = 0 then null else (coalesce({c}, 0)::double - {p}::double) / {p}::double end"


REVENUE_YTD_MONTHLY_SQL = _periods("""
select year, month_number, year_month, cast(r as decimal(24,2)) as revenue, cast(ytd as decimal(24,2)) as revenue_ytd from (
  select *, sum(r) over (partition by year order by idx rows between unbounded preceding and current row) as ytd from cmp)
where r is not null or ytd is not null""")

REVENUE_YOY_MONTHLY_SQL = _periods(f"""
select year_month, cast(r as decimal(24,2)) as revenue, cast(yr as decimal(24,2)) as revenue_prior_year,
  {_change('r', 'yr')} as revenue_yoy from cmp where r is not null or yr is not null""")

REVENUE_MOM_MONTHLY_SQL = _periods(f"""
select year_month, cast(r as decimal(24,2)) as revenue, cast(mr as decimal(24,2)) as revenue_prior_month,
  {_change('r', 'mr')} as revenue_mom from cmp where r is not null or mr is not null""")

TRANSACTIONS_YOY_MONTHLY_SQL = _periods(f"""
select year_month, cast(t as bigint) as transactions, cast(yt as bigint) as transactions_prior_year,
  {_change('t', 'yt')} as transactions_yoy from cmp where t is not null or yt is not null""")

_MARGIN = _ratio("p", "r")
_MARGIN_PY = _ratio("yp", "yr")
_MARGIN_DIFF = f"case when ({_MARGIN}) is null and ({_MARGIN_PY}) is null then null else coalesce({_MARGIN}, 0) - coalesce({_MARGIN_PY}, 0) end"

PROFIT_MARGIN_YOY_MONTHLY_SQL = _periods(f"""
select year_month, cast(p as decimal(24,2)) as profit, cast(yp as decimal(24,2)) as profit_prior_year,
  {_change('p', 'yp')} as profit_yoy, {_MARGIN} as margin, {_MARGIN_PY} as margin_prior_year, {_MARGIN_DIFF} as margin_yoy
from cmp where p is not null or yp is not null or ({_MARGIN}) is not null or ({_MARGIN_PY}) is not null""")

REVENUE_YOY_DAILY_SQL = _with(f"""
select d.date, cast(c.r as decimal(24,2)) as revenue, cast(y.r as decimal(24,2)) as revenue_prior_year, {_change('c.r', 'y.r')} as revenue_yoy
from dim_date d
left join (select date_id, sum(net_revenue) as r from fact_sales group by all) c using (date_id)
left join (select dd.date, sum(net_revenue) as r from fact_sales f join dim_date dd using (date_id) group by all) y
  on y.date = cast(d.date - interval 12 month as date)
where c.r is not null or y.r is not null""")

YOY_BY_REGION_QUARTER_SQL = _periods(f"""
, rt as (select g.region, d.year * 12 + d.month_number - 1 as idx, sum(net_revenue) as r
         from fact_sales f join dim_date d using (date_id) join dim_region g using (region_id) group by all),
cur as (select region, year, quarter, sum(r) as r from rt join cal using (idx) group by all),
pri as (select region, cal.year, cal.quarter, sum(r) as r from rt join cal on cal.idx = rt.idx + 12 group by all)
select coalesce(cur.region, pri.region) as region, cast(coalesce(cur.year, pri.year) as smallint) as year,
  coalesce(cur.quarter, pri.quarter) as quarter, cast(cur.r as decimal(24,2)) as revenue,
  cast(pri.r as decimal(24,2)) as revenue_prior_year, {_change('cur.r', 'pri.r')} as revenue_yoy
from cur full join pri on cur.region = pri.region and cur.year = pri.year and cur.quarter = pri.quarter
where cur.r is not null or pri.r is not null""")

# ---- breakdowns, rankings and cohorts ------------------------------------------------

def _breakdown_sql(members: dict[str, tuple[str | None, str]], kpis: bool) -> str:
    """Each dimension's rows join only the dimension table its member comes from."""
    keys = {"dim_date": "date_id", "dim_product": "product_id", "dim_region": "region_id",
            "dim_seller": "seller_id", "dim_customer": "customer_id"}
    parts = " union all ".join(
        f"select '{k}' as dimension, cast({'t.' + c if t else 'f.' + c} as varchar) as member, net_revenue, gross_profit, sale_id "
        f"from fact_sales f" + (f" join {t} t using ({keys[t]})" if t else "")
        for k, (t, c) in members.items())
    extra = f", {_ratio('sum(gross_profit)', 'sum(net_revenue)')} as margin, count(distinct sale_id) as transactions" if kpis else ""
    return _with(f"""select dimension, member, cast(sum(net_revenue) as decimal(24,2)) as revenue,
  cast(sum(gross_profit) as decimal(24,2)) as gross_profit{extra} from ({parts}) group by all""")


OVERVIEW_BREAKDOWNS_SQL = _breakdown_sql({
    "month": ("dim_date", "year_month"), "product": ("dim_product", "product_name"), "category": ("dim_product", "category"),
    "region": ("dim_region", "region"), "seller": ("dim_seller", "seller_name")}, True)
SALES_BREAKDOWNS_SQL = _breakdown_sql({
    "region": ("dim_region", "region"), "state": ("dim_region", "state"), "category": ("dim_product", "category"),
    "channel": (None, "channel"), "month": ("dim_date", "year_month")}, False)
CUSTOMER_PRODUCT_PERFORMANCE_SQL = _breakdown_sql({
    "customer": ("dim_customer", "customer_id"), "segment": ("dim_customer", "segment"),
    "product": ("dim_product", "product_id"), "month": ("dim_date", "year_month")}, True)

SALES_CUBE_ROLLUP_SQL = _with("""
select cast(grouping(region) + grouping(category) + grouping(year) as integer) as level, region, category,
  cast(year as smallint) as year, cast(sum(net_revenue) as decimal(24,2)) as revenue,
  cast(sum(gross_profit) as decimal(24,2)) as gross_profit, count(distinct sale_id) as transactions
from fact_sales f join dim_region using (region_id) join dim_product using (product_id) join dim_date using (date_id)
group by rollup (region, category, year)""")

SELLER_RANK_WITHIN_TEAM_SQL = _with(f"""
select seller_id, seller_name, seller_team, revenue,
  case when sum(revenue) over (partition by seller_team) = 0 then null
       else revenue::double / (sum(revenue) over (partition by seller_team))::double end as team_share,
  cast(rank() over (partition by seller_team order by revenue desc nulls last) as integer) as rank_in_team
from (select s.seller_id, s.seller_name, s.seller_team, cast(sum(net_revenue) as decimal(24,2)) as revenue
      from fact_sales f join dim_seller s using (seller_id) group by all)""")

_FIRST = """
fm as (select f.*, d.year_month, d.year * 12 + d.month_number - 1 as idx from fact_sales f join dim_date d using (date_id)),
fc as (select customer_id, min(idx) as first_idx from fm group by all)"""

CUSTOMER_COHORT_REVENUE_SQL = "with " + STAR_CTE + "," + _FIRST + """
select printf('%04d-%02d', first_idx // 12, first_idx % 12 + 1) as cohort, cast(idx - first_idx as integer) as months_since,
  count(distinct customer_id) as customers, cast(sum(net_revenue) as decimal(24,2)) as revenue, count(distinct sale_id) as transactions
from fm join fc using (customer_id) group by all"""

NEW_VS_RETURNING_MONTHLY_SQL = "with " + STAR_CTE + "," + _FIRST + """
select year_month, count(distinct customer_id) filter (where idx = first_idx) as new_customers,
  count(distinct customer_id) filter (where idx <> first_idx) as returning_customers,
  cast(sum(net_revenue) filter (where idx = first_idx) as decimal(24,2)) as new_revenue,
  cast(sum(net_revenue) filter (where idx <> first_idx) as decimal(24,2)) as returning_revenue
from fm join fc using (customer_id) group by all"""

PRODUCT_REVENUE_PARETO_SQL = _with("""
select product_id, position, revenue, cast(cum as decimal(24,2)) as cumulative_revenue,
  case when total = 0 then null else cum::double / total::double end as cumulative_share from (
  select product_id, revenue, row_number() over (order by revenue desc nulls last, product_id) as position,
    sum(revenue) over (order by revenue desc nulls last, product_id rows between unbounded preceding and current row) as cum,
    sum(revenue) over () as total
  from (select product_id, cast(sum(net_revenue) as decimal(24,2)) as revenue from fact_sales group by all))""")

# ---- checks and audits ---------------------------------------------------------------------

_FAIL_INT = "try_cast({c} as decimal(38,10)) is null"
CHECK_TYPE_COERCIONS_SQL = "with " + KEPT_ROWS_CTE + "\nselect * from (select " + ", ".join(
    [f"count(*) filter (where ({_DATE.format(c='sale_date')}) is null) as sale_date"]
    + [f"count(*) filter (where {_FAIL_INT.format(c=c)}) as {c}" for c in ["customer_id", "product_id", "seller_id", "region_id", "quantity"]]
    + [f"count(*) filter (where {c} is not null and {_FAIL_INT.format(c=c)}) as {c}" for c in ["unit_price", "unit_cost", "discount_pct"]]
) + " from kept) unpivot (failures for column_name in (sale_date, customer_id, product_id, seller_id, region_id, quantity, unit_price, unit_cost, discount_pct))"

CHECK_FOREIGN_KEYS_SQL = _with("""
select 'customer_id' as key_column, count(*) filter (where customer_id not in (select customer_id from dim_customer) or customer_id is null) as orphan_rows from fact_sales
union all select 'product_id', count(*) filter (where product_id not in (select product_id from dim_product) or product_id is null) from fact_sales
union all select 'seller_id', count(*) filter (where seller_id not in (select seller_id from dim_seller) or seller_id is null) from fact_sales
union all select 'region_id', count(*) filter (where region_id not in (select region_id from dim_region) or region_id is null) from fact_sales
union all select 'date_id', count(*) filter (where date_id not in (select date_id from dim_date) or date_id is null) from fact_sales""")

CHECK_UNIQUE_KEYS_SQL = _with("""
select 'dim_customer' as table_name, cast(customer_id as varchar) as key_value, count(*) as copies from dim_customer group by all having count(*) > 1
union all select 'dim_product', cast(product_id as varchar), count(*) from dim_product group by all having count(*) > 1
union all select 'dim_seller', cast(seller_id as varchar), count(*) from dim_seller group by all having count(*) > 1
union all select 'dim_region', cast(region_id as varchar), count(*) from dim_region group by all having count(*) > 1
union all select 'dim_date', cast(date_id as varchar), count(*) from dim_date group by all having count(*) > 1""")


def _contract(table: str, columns: list[str], limits: dict[str, int], unique: list[str]) -> str:
    parts = [f"select '{table}' as table_name, '{c}' as column_name, 'not_null' as check_name, count(*) filter (where {c} is null) as violations from {table}"
             for c in columns]
    parts += [f"select '{table}', '{c}', 'too_long', count(*) filter (where length({c}) > {n}) from {table}" for c, n in limits.items()]
    parts += [f"select '{table}', '{c}', 'unique', count({c}) - count(distinct {c}) from {table}" for c in unique]
    return " union all ".join(parts)


def _contract_sql() -> str:
    from tallystar.schema import STAR_SCHEMAS, TEXT_LIMITS
    parts = []
    for table, schema in STAR_SCHEMAS.items():
        cols = [f.name for f in schema.fields]
        parts.append(_contract(table, cols, TEXT_LIMITS.get(table, {}), [cols[0]] + (["date"] if table == "dim_date" else [])))
    return _with(" union all ".join(parts))


CHECK_TABLE_CONTRACT_SQL = _contract_sql()
LOAD_STAR_CSV_SQL = CHECK_TABLE_CONTRACT_SQL

EXTRACT_RECONCILIATION_SQL = "with " + STAR_CTE + f""",
months as (select strftime({_DATE.format(c='sale_date')}, '%Y-%m') as month, 'raw' as kind, false as flag, null::decimal(14,2) as net_revenue from sale_extract
  union all select strftime({_DATE.format(c='sale_date')}, '%Y-%m'), 'kept', {_RAW_STATUS} is null or {_RAW_STATUS} = 'cancelado', null from kept
  union all select substr(cast(date_id as varchar), 1, 4) || '-' || substr(cast(date_id as varchar), 5, 2), 'fact',
    lower({_trim('order_status')}) = 'devolvido', net_revenue from fact_sales)
select month, count(*) filter (where kind = 'raw') as raw_rows, count(*) filter (where kind = 'kept') as kept_rows,
  count(*) filter (where kind = 'kept' and flag) as cancelled_rows, count(*) filter (where kind = 'fact') as fact_rows,
  count(*) filter (where kind = 'fact' and flag) as returns, cast(sum(net_revenue) as decimal(24,2)) as revenue
from months group by month"""

_COLS22 = ", ".join(["sale_id", "sale_date", "customer_id", "customer_name", "customer_segment", "city", "state", "region",
                     "region_id", "product_id", "product_name", "category", "subcategory", "unit_price", "quantity",
                     "discount_pct", "unit_cost", "seller_id", "seller_name", "seller_team", "channel", "order_status"])

DUPLICATE_CONFLICTS_SQL = f"""
select sale_id, copies, versions, first_status, last_status, kept_cancelled from (
  select sale_id, count(*) as copies, count(distinct ({_COLS22})) as versions,
    arg_min_null(order_status, (ingested_at, extract_file, line_no)) as first_status,
    arg_max_null(order_status, (ingested_at, extract_file, line_no)) as last_status,
    coalesce(lower({_trim('arg_min_null(order_status, (ingested_at, extract_file, line_no))')}) = 'cancelado'
      and bool_or({_RAW_STATUS} <> 'cancelado'), false) as kept_cancelled
  from sale_extract where sale_id is not null group by sale_id) where versions >= 2"""

EXTRACT_PROFILE_SQL = "select * from (" + " union all ".join(
    f"""select '{c}' as column_name, count(*) filter (where {c} is null) as null_count,
      count(*) filter (where {_trim(c)} = '') as blank_count,
      count(*) filter (where {_trim(c)} <> '' and {_trim(c)} <> {c}) as padded_count,
      count(distinct {c}) as distinct_raw, count(distinct nfc_normalize(lower(nullif({_trim(c)}, '')))) as distinct_clean,
      cast(max(length({c})) as integer) as max_length from sale_extract"""
    for c in _COLS22.split(", ")) + ")"

# ---- single time measures and labels -------------------------------------------------


def _only(sql: str, column: str) -> str:
    return f"select year_month, {column} from ({sql}) where {column} is not null"


def _label(v: str, scale: str, unit: str) -> str:
    return (f"case when {v} is null then null else (case when {v} >= 0 then '▲ ' else '▼ ' end) || "
            f"replace(printf('%.2f', round(abs({v} * {scale}), 2)), '.', ',') || '{unit}' || ' vs. ano anterior' end")


YOY_KPI_LABELS_SQL = _periods(f"""
select year_month, {_label(_change('r', 'yr'), '100', '%')} as revenue_yoy_label,
  {_label(_change('p', 'yp'), '100', '%')} as profit_yoy_label,
  {_label(f'({_MARGIN_DIFF})', '1', ' p.p.')} as margin_yoy_label,
  {_label(_change('t', 'yt'), '100', '%')} as transactions_yoy_label
from cmp where r is not null or yr is not null or p is not null or yp is not null or t is not null or yt is not null""")

REVENUE_YTD_SQL = _only(REVENUE_YTD_MONTHLY_SQL, "revenue_ytd")
REVENUE_PRIOR_YEAR_SQL = _only(REVENUE_YOY_MONTHLY_SQL, "revenue_prior_year")
REVENUE_YOY_SQL = _only(REVENUE_YOY_MONTHLY_SQL, "revenue_yoy")
REVENUE_PRIOR_MONTH_SQL = _only(REVENUE_MOM_MONTHLY_SQL, "revenue_prior_month")
REVENUE_MOM_SQL = _only(REVENUE_MOM_MONTHLY_SQL, "revenue_mom")
PROFIT_PRIOR_YEAR_SQL = _only(PROFIT_MARGIN_YOY_MONTHLY_SQL, "profit_prior_year")
PROFIT_YOY_SQL = _only(PROFIT_MARGIN_YOY_MONTHLY_SQL, "profit_yoy")
MARGIN_PRIOR_YEAR_SQL = _only(PROFIT_MARGIN_YOY_MONTHLY_SQL, "margin_prior_year")
MARGIN_YOY_SQL = _only(PROFIT_MARGIN_YOY_MONTHLY_SQL, "margin_yoy")
TRANSACTIONS_PRIOR_YEAR_SQL = _only(TRANSACTIONS_YOY_MONTHLY_SQL, "transactions_prior_year")
TRANSACTIONS_YOY_SQL = _only(TRANSACTIONS_YOY_MONTHLY_SQL, "transactions_yoy")
REVENUE_YOY_LABEL_SQL = _only(YOY_KPI_LABELS_SQL, "revenue_yoy_label")
PROFIT_YOY_LABEL_SQL = _only(YOY_KPI_LABELS_SQL, "profit_yoy_label")
MARGIN_YOY_LABEL_SQL = _only(YOY_KPI_LABELS_SQL, "margin_yoy_label")
TRANSACTIONS_YOY_LABEL_SQL = _only(YOY_KPI_LABELS_SQL, "transactions_yoy_label")

OVERVIEW_KPI_CARDS_SQL = _periods(f"""
, yc as (select year, sum(r) as r, sum(p) as p, sum(t) as t, sum(yr) as yr, sum(yp) as yp, sum(yt) as yt from cmp group by year)
select cast(year as smallint) as year, cast(r as decimal(24,2)) as revenue, {_change('r', 'yr')} as revenue_yoy,
  {_label(_change('r', 'yr'), '100', '%')} as revenue_label,
  cast(p as decimal(24,2)) as gross_profit, {_change('p', 'yp')} as profit_yoy, {_label(_change('p', 'yp'), '100', '%')} as profit_label,
  {_MARGIN} as margin, {_MARGIN_DIFF} as margin_yoy, {_label(f'({_MARGIN_DIFF})', '1', ' p.p.')} as margin_label,
  cast(t as bigint) as transactions, {_change('t', 'yt')} as transactions_yoy, {_label(_change('t', 'yt'), '100', '%')} as transactions_label
from yc where r is not null or yr is not null or p is not null or yp is not null or t is not null or yt is not null""")

# ---- row counts of built and published tables -------------------------------------------

_TABLE_COUNTS = """select 'dim_region' as table_name, count(*) as row_count from dim_region
union all select 'dim_customer', count(*) from dim_customer union all select 'dim_product', count(*) from dim_product
union all select 'dim_seller', count(*) from dim_seller union all select 'dim_date', count(*) from dim_date
union all select 'fact_sales', count(*) from fact_sales"""

PUBLISH_STAR_TABLES_SQL = _with(_TABLE_COUNTS)
LOAD_TYPED_TABLES_SQL = PUBLISH_STAR_TABLES_SQL
EXPORT_STAR_CSV_SQL = _with(f"select table_name, row_count as rows_written from ({_TABLE_COUNTS})")
BUILD_STAR_SCHEMA_SQL = _with("""
select 'raw' as stage, (select count(*) from sale_extract) as row_count
union all select 'deduplicated', (select count(distinct sale_id) from sale_extract)
union all select 'clean', (select count(*) from clean)
union all select 'dim_customer', (select count(*) from dim_customer) union all select 'dim_product', (select count(*) from dim_product)
union all select 'dim_seller', (select count(*) from dim_seller) union all select 'dim_region', (select count(*) from dim_region)
union all select 'dim_date', (select count(*) from dim_date) union all select 'fact_sales', (select count(*) from fact_sales)""")
RUN_PIPELINE_SQL = BUILD_STAR_SCHEMA_SQL
REGISTER_VIEWS_SQL = " union all ".join(
    f"select '{v}' as view_name, (select count(*) from ({sql})) as row_count"
    for v, sql in [("vw_sales_monthly", VW_SALES_MONTHLY_SQL), ("vw_sales_by_region", VW_SALES_BY_REGION_SQL),
                   ("vw_sales_by_category", VW_SALES_BY_CATEGORY_SQL), ("vw_customer_metrics", VW_CUSTOMER_METRICS_SQL)])

# ---- votes, quarantine, file arrivals and requests ------------------------------------------

DIMENSION_VOTE_CONFLICTS_SQL = MODAL_VALUE_SQL.split("select dimension, entity_id, attribute, coalesce(v, 'Unknown')")[0] + """
select dimension, entity_id, attribute, candidates, max(v) filter (where rn = 1) as winner,
  max(votes) filter (where rn = 1) as winner_votes, max(votes) filter (where rn = 2) as runner_up_votes,
  max(votes) filter (where rn = 1) = max(votes) filter (where rn = 2) as tied
from (select *, row_number() over (partition by dimension, entity_id, attribute order by votes desc, v) as rn,
        count(*) over (partition by dimension, entity_id, attribute) as candidates
      from votes where v is not null)
where candidates >= 2 group by dimension, entity_id, attribute, candidates"""

QUARANTINE_INVALID_ROWS_SQL = f"""
select sale_id, extract_file, line_no, reason, kept from (
  select sale_id, extract_file, line_no,
    case when sale_id is null or customer_id is null or product_id is null or seller_id is null then 'null_key'
         when ({_DATE.format(c='sale_date')}) is null then 'bad_date'
         when {' or '.join(_FAIL_INT.format(c=c) for c in ['customer_id', 'product_id', 'seller_id', 'region_id', 'quantity'])} then 'bad_integer'
         when {' or '.join(f'({c} is not null and {_FAIL_INT.format(c=c)})' for c in ['unit_price', 'unit_cost', 'discount_pct'])} then 'bad_number'
    end as reason,
    coalesce(sale_id is not null and row_number() over (partition by sale_id order by ingested_at, extract_file, line_no) = 1, false) as kept
  from sale_extract) where reason is not null"""

STREAM_FILE_MONITOR_SQL = """
with firsts as (
  select extract_file, line_no from (
    select extract_file, line_no, row_number() over (partition by sale_id order by ingested_at, extract_file, line_no) as rn
    from sale_extract where sale_id is not null) where rn = 1),
lines as (
  select extract_file, line_no, min(ingested_at) as ingested_at, count(*) as copies, max((sale_id is null)::int) as null_id
  from sale_extract group by all)
select l.extract_file, min(l.ingested_at) as ingested_at, sum(copies)::bigint as rows, sum(copies - 1)::bigint as reload_rows,
  count(f.line_no)::bigint as new_sales, (sum(case when null_id = 0 then 1 else 0 end) - count(f.line_no))::bigint as repeat_rows,
  sum(copies * null_id)::bigint as null_ids
from lines l left join firsts f using (extract_file, line_no) group by l.extract_file"""

_KNOWN_MEASURES = ("revenue, gross_revenue_total, gross_profit_total, cost_total, units_sold, transactions, active_customers, "
                   "avg_ticket, margin, avg_discount, revenue_per_customer, revenue_ytd, revenue_prior_year, revenue_yoy, "
                   "revenue_prior_month, revenue_mom, profit_prior_year, profit_yoy, margin_prior_year, margin_yoy, "
                   "transactions_prior_year, transactions_yoy").split(", ")
_ATTRS = {
    "dim_customer": ["customer_id", "customer_name", "segment", "city", "state"],
    "dim_product": ["product_id", "product_name", "category", "subcategory"],
    "dim_seller": ["seller_id", "seller_name", "seller_team"],
    "dim_region": ["region_id", "region", "state"],
    "dim_date": ["date_id", "date", "year", "quarter", "month_number", "month_name", "year_month", "day",
                 "weekday_number", "weekday_name", "is_weekend"],
    "fact_sales": ["channel", "order_status"],
}
_KNOWN_ATTRS = [f"{t}.{c}" for t, cs in _ATTRS.items() for c in cs]
def _LIST(xs: list[str]) -> str:
    return "[" + ", ".join(f"'{x}'" for x in xs) + "]"

_VALUES = " union all ".join(f"select distinct '{t}.{c}' as attribute, cast({c} as varchar) as value from {t}" for t, cs in _ATTRS.items() for c in cs)

VALIDATE_SLICE_REQUESTS_SQL = _with(f"""
, star_values as ({_VALUES})
select distinct * from (
  select request_id, 'unknown_measure' as problem, m as detail from (select request_id, unnest(measures) as m from slice_requests)
    where not list_contains({_LIST(_KNOWN_MEASURES)}, m)
  union all
  select request_id, 'unknown_attribute', a from (
    select request_id, unnest(list_concat(group_by, list_transform(filters, lambda f: f.attribute))) as a from slice_requests)
    where not list_contains({_LIST(_KNOWN_ATTRS)}, a)
  union all
  select request_id, 'bad_grain', period_grain from slice_requests
    where period_grain is not null and period_grain not in ('day', 'month', 'quarter', 'year')
  union all
  select request_id, 'absent_value', value from (
    select request_id, f.attribute as attribute, unnest(f.values) as value from (select request_id, unnest(filters) as f from slice_requests)) q
    where list_contains({_LIST(_KNOWN_ATTRS)}, attribute)
      and not exists (select 1 from star_values s where s.attribute = q.attribute and s.value = q.value)
  union all
  select request_id, 'repeat', cast(first_id as varchar) from (
    select request_id, first_value(request_id) over (partition by measures, group_by, filters, period_grain
                                                      order by requested_at, request_id) as first_id
    from slice_requests) where request_id <> first_id
)""")

TRAILING_YEAR_KPIS_SQL = _with(""", w as (select date, cast(date - interval 12 month as date) as before from dim_date),
s as (select d.date as day, f.* from fact_sales f join dim_date d using (date_id)),
figures as (
  select w.date, cast(coalesce(sum(net_revenue), 0) as decimal(24,2)) as revenue, cast(coalesce(sum(gross_profit), 0) as decimal(24,2)) as gross_profit,
    count(*) as transactions
  from w join s on s.day > w.before and s.day <= w.date group by 1),
customers as (select distinct w.date, w.before, customer_id from w join s on s.day > w.before and s.day <= w.date where customer_id is not null),
counts as (
  select a.date, count(*) as active_customers, count(b.customer_id) as retained_customers
  from customers a left join customers b on b.date = a.before and b.customer_id = a.customer_id group by 1)
select date, revenue, gross_profit, case when revenue <> 0 then gross_profit::double / revenue::double end as margin, transactions,
  coalesce(active_customers, 0) as active_customers, coalesce(retained_customers, 0) as retained_customers
from figures left join counts using (date)""")

REVENUE_AS_KNOWN_SQL = _with(""", s as (
  select date_trunc('month', c.sale_date) as m, date_trunc('month', k.ingested_at) as delivered, net_revenue
  from (select sale_id, sale_date from clean where sale_date is not null) c join fact_sales using (sale_id) join kept k using (sale_id)),
months as (
  select m, unnest(generate_series(min(delivered), (select date_trunc('month', max(ingested_at)) from sale_extract), interval 1 month)) as report,
    coalesce(sum(net_revenue), 0) as total
  from s group by m)
select strftime(m, '%Y-%m') as sale_month, strftime(report, '%Y-%m') as report_month, count(*) as known_transactions,
  cast(coalesce(sum(net_revenue), 0) as decimal(24,2)) as known_revenue,
  case when total <> 0 then coalesce(sum(net_revenue), 0)::double / total::double end as known_share
from months join s using (m) where delivered <= report group by m, report, total""")
