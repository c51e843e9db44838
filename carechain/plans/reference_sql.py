"""DuckDB statements that state what some named queries return.

They run over the raw tables registered as views under their table names
(``inventory_feed``, ``shipment_feed``, ...) and serve as an independent check
of the Spark queries in ``catalog``.  Queries whose result depends on Spark's
Murmur3 ``hash`` (the vendor code) have no statement here: DuckDB has no equal
function.
"""

from __future__ import annotations

# Valid inventory rows with their curated columns, before one row per id is kept.
_INVENTORY_ROWS = """
inv_valid as (
    select * from inventory_feed
    where item_id is not null and hospital_id is not null
      and coalesce(quantity_on_hand >= 0, true) and coalesce(unit_cost >= 0, true)
),
inv_typed as (
    select
        upper(trim(item_id, ' ')) as product_id,
        upper(trim(hospital_id, ' ')) as hospital_id,
        upper(trim(supplier_id, ' ')) as supplier_id,
        upper(trim(item_name, ' ')) as product_name,
        upper(trim(category, ' ')) as category,
        coalesce(quantity_on_hand, 0) as quantity_on_hand,
        coalesce(reorder_level, 10) as reorder_level,
        coalesce(safety_stock, 5) as safety_stock,
        coalesce(unit_cost, 0.0) as unit_cost,
        coalesce(try_strptime(last_restocked_date, '%Y-%m-%d'),
                 try_strptime(last_restocked_date, '%m/%d/%Y'))::date as last_restocked_dt,
        coalesce(try_strptime(record_date, '%Y-%m-%d'), try_strptime(record_date, '%m/%d/%Y'))::date as record_date,
        landed_at
    from inv_valid
),
inv_rows as (
    select *,
        concat_ws('-', product_id, hospital_id, strftime(record_date, '%Y%m%d')) as inventory_id,
        case when quantity_on_hand = 0 then 'STOCKOUT'
             when quantity_on_hand < safety_stock then 'CRITICAL_LOW'
             when quantity_on_hand < reorder_level then 'LOW'
             when quantity_on_hand > 3 * reorder_level::bigint then 'OVERSTOCK'
             else 'ADEQUATE' end as stock_status,
        (record_date - last_restocked_dt)::int as days_since_restock,
        round(quantity_on_hand * unit_cost, 2) as inventory_value
    from inv_typed
),
inv_ranked as (
    select *, row_number() over (
        partition by inventory_id
        order by days_since_restock asc nulls last, landed_at desc nulls last, quantity_on_hand desc nulls last,
                 inventory_id desc nulls last, product_id desc nulls last, hospital_id desc nulls last, supplier_id desc nulls last, product_name desc nulls last, category desc nulls last, quantity_on_hand desc nulls last, reorder_level desc nulls last, safety_stock desc nulls last, unit_cost desc nulls last, last_restocked_dt desc nulls last, record_date desc nulls last, stock_status desc nulls last, days_since_restock desc nulls last, inventory_value desc nulls last, stock_status in ('STOCKOUT', 'CRITICAL_LOW') desc nulls last) as rn
    from inv_rows
),
curated_inventory as (
    select inventory_id, product_id, hospital_id, supplier_id, product_name, category, quantity_on_hand,
        reorder_level, safety_stock, unit_cost, last_restocked_dt, record_date, stock_status, days_since_restock,
        inventory_value, stock_status in ('STOCKOUT', 'CRITICAL_LOW') as is_critical_shortage,
        case stock_status when 'STOCKOUT' then 100 when 'CRITICAL_LOW' then 80 when 'LOW' then 50 else 10 end
            as restock_urgency_score,
        '2025-01-01' as etl_run_date, 'inventory-curation' as etl_job_name,
        now() at time zone 'UTC' as etl_load_ts
    from inv_ranked where rn = 1
)
"""

_SHIP_DATE = "coalesce(try_strptime({c}, '%d-%b-%y'), try_strptime({c}, '%m/%d/%Y'), try_strptime({c}, '%Y-%m-%d'))::date"

# Valid shipment rows with their curated columns (without the vendor code), one per id.
_SHIPMENT_ROWS = f"""
shp_valid as (
    select * from shipment_feed
    where id is not null and vendor is not null
      and {_SHIP_DATE.format(c='po_sent_to_vendor_date')} is not null
      and {_SHIP_DATE.format(c='scheduled_delivery_date')} is not null
),
shp_typed as (
    select id as shipment_id, vendor,
        upper(trim(vendor, ' ')) as supplier_name,
        upper(trim(item_description, ' ')) as product_name,
        upper(trim(shipment_mode, ' ')) as carrier,
        upper(trim(product_group, ' ')) as product_group_raw,
        country as destination_country,
        'HOSP-' || upper(substr(regexp_replace(country, '[^A-Za-z]', '', 'g'), 1, 4)) as hospital_id,
        {_SHIP_DATE.format(c='po_sent_to_vendor_date')} as ship_date,
        {_SHIP_DATE.format(c='scheduled_delivery_date')} as expected_delivery_date,
        {_SHIP_DATE.format(c='delivered_to_client_date')} as actual_delivery_date,
        coalesce(lower(first_line_designation) = 'true', false) as is_critical,
        coalesce(line_item_quantity, 0) as quantity_shipped,
        coalesce(line_item_value, 0.0) as shipment_cost,
        coalesce(unit_price, 0.0) as cost_per_unit,
        coalesce(freight_cost_usd, 0.0) as freight_cost,
        landed_at
    from shp_valid
),
shp_rows as (
    select *,
        case product_group_raw when 'ARV' then 'CRITICAL' when 'HRDT' then 'HIGH' when 'ANTIM' then 'HIGH'
             when 'MRDT' then 'STANDARD' when 'ACT' then 'STANDARD' else 'LOW' end as priority,
        (expected_delivery_date - ship_date)::int as planned_transit_days,
        (actual_delivery_date - ship_date)::int as actual_transit_days,
        (actual_delivery_date - expected_delivery_date)::int as delivery_delay_days
    from shp_typed
),
shp_ordered as (
    select *,
        case priority when 'CRITICAL' then 2 when 'HIGH' then 3 when 'STANDARD' then 5 when 'LOW' then 7 else 5 end
            as sla_days,
        case when actual_delivery_date is null then null else delivery_delay_days <= 0 end as sla_met,
        case when actual_delivery_date is null then 'IN_TRANSIT' when delivery_delay_days < 0 then 'EARLY'
             when delivery_delay_days = 0 then 'ON_TIME' when delivery_delay_days between 1 and 2 then 'SLIGHTLY_LATE'
             else 'SIGNIFICANTLY_LATE' end as performance
    from shp_rows
),
shp_ranked as (
    select *, row_number() over (
        partition by shipment_id
        order by actual_delivery_date desc nulls last, landed_at desc nulls last,
                 shipment_id desc nulls last, supplier_name desc nulls last, hospital_id desc nulls last, destination_country desc nulls last, carrier desc nulls last, product_name desc nulls last, product_group_raw desc nulls last, priority desc nulls last, sla_days desc nulls last, ship_date desc nulls last, expected_delivery_date desc nulls last, actual_delivery_date desc nulls last, planned_transit_days desc nulls last, actual_transit_days desc nulls last, delivery_delay_days desc nulls last, sla_met desc nulls last, performance desc nulls last, is_critical desc nulls last, quantity_shipped desc nulls last, shipment_cost desc nulls last, cost_per_unit desc nulls last, freight_cost desc nulls last) as rn
    from shp_ordered
),
curated_shipments as (
    select *,
        case when actual_delivery_date is null then null else delivery_delay_days <= 0 end as is_sla_met,
        case when actual_delivery_date is null then 'IN_TRANSIT' when delivery_delay_days < 0 then 'EARLY'
             when delivery_delay_days = 0 then 'ON_TIME' when delivery_delay_days between 1 and 2 then 'SLIGHTLY_LATE'
             else 'SIGNIFICANTLY_LATE' end as delivery_performance
    from shp_ranked where rn = 1
),
delivered as (select * from curated_shipments where actual_delivery_date is not null)
"""

_PROC_DATE = "coalesce(try_strptime({c}, '%m/%d/%Y %H:%M'), try_strptime({c}, '%Y-%m-%d'))::date"

# Valid order lines with their curated columns (without the vendor code), one per order.
_PROCUREMENT_ROWS = f"""
po_valid as (
    select * from procurement_feed
    where order_id is not null and product_name is not null and coalesce(order_item_quantity > 0, true)
),
po_rows as (
    select 'PO-' || order_id::varchar as purchase_order_id, order_item_id,
        {_PROC_DATE.format(c='order_date_dateorders')} as order_date,
        {_PROC_DATE.format(c='shipping_date_dateorders')} as ship_date,
        'HOSP-' || upper(substr(regexp_replace(coalesce(customer_state, 'UNK'), '[^A-Za-z]', '', 'g'), 1, 4))
            as hospital_id,
        coalesce(department_name, 'UNKNOWN') as department_text,
        upper(trim(product_name, ' ')) as product_name, product_price as unit_price,
        days_for_shipment_scheduled as lead_time_days,
        case shipping_mode when 'Same Day' then 'EXECUTIVE' when 'First Class' then 'DIRECTOR'
             when 'Second Class' then 'MANAGER' else 'STANDARD' end as approval_level,
        coalesce(late_delivery_risk = 0, false) as is_sla_met,
        upper(trim(coalesce(category_name, 'GENERAL'), ' ')) as category,
        order_item_quantity as quantity_ordered, order_item_total as total_order_value,
        round(order_item_total * 1.05, 2) as budget_amount,
        case upper(trim(order_status, ' ')) when 'COMPLETE' then 'RECEIVED' when 'CLOSED' then 'RECEIVED'
             when 'PENDING' then 'APPROVED' when 'PROCESSING' then 'APPROVED' when 'CANCELED' then 'CANCELLED'
             when 'SUSPECTED_FRAUD' then 'CANCELLED' else 'DRAFT' end as po_status
    from po_valid
),
po_ranked as (
    select *, row_number() over (partition by purchase_order_id
                                 order by order_date desc nulls last, order_item_id asc) as rn
    from po_rows
),
curated_procurement as (
    select *, round(case when budget_amount = 0 then null
                         else (total_order_value - budget_amount) / budget_amount * 100 end, 2) as cost_variance_pct
    from po_ranked where rn = 1
)
"""

_HOSPITAL_DIM = """
hosp as (
    select upper(trim(hospital_id, ' ')) as hospital_id, upper(trim(hospital_name, ' ')) as hospital_name,
        upper(trim(hospital_type, ' ')) as hospital_type, upper(trim(region, ' ')) as region,
        upper(trim(country, ' ')) as country, upper(trim(state, ' ')) as state, upper(trim(city, ' ')) as city,
        bed_count, is_active, updated_at
    from hospital_feed where hospital_id is not null
),
dim_hospital as (
    select md5(hospital_id) as hospital_key, hospital_id, hospital_name, hospital_type, region, country, state, city,
        bed_count, is_active
    from (select *, row_number() over (partition by hospital_id
              order by updated_at desc nulls last, bed_count desc nulls last, hospital_name asc nulls last,
                       is_active desc nulls last, hospital_type asc nulls last, region asc nulls last,
                       city asc nulls last) as rn
          from hosp) where rn = 1
)
"""

_PRODUCT_DIM = """
prod as (
    select upper(trim(product_id, ' ')) as product_id, upper(trim(product_name, ' ')) as product_name,
        upper(trim(category, ' ')) as category, upper(trim(subcategory, ' ')) as subcategory,
        upper(trim(unit_of_measure, ' ')) as unit_of_measure, is_critical,
        upper(trim(dosage_form, ' ')) as dosage_form, upper(trim(manufacturer, ' ')) as manufacturer, updated_at
    from product_feed where product_id is not null
),
dim_product as (
    select md5(product_id) as product_key, product_id, product_name, category, subcategory, unit_of_measure,
        is_critical, dosage_form, manufacturer
    from (select *, row_number() over (partition by product_id
              order by updated_at desc nulls last, product_name asc nulls last, category asc nulls last,
                       is_critical desc nulls last, manufacturer asc nulls last) as rn
          from prod) where rn = 1
)
"""

_SUPPLIER_HISTORY = """
stg_sup as (
    select upper(trim(supplier_id, ' ')) as supplier_id, upper(trim(supplier_name, ' ')) as supplier_name,
        upper(trim(supplier_type, ' ')) as supplier_type, upper(trim(country, ' ')) as country,
        upper(trim(state, ' ')) as state, upper(trim(city, ' ')) as city,
        lower(trim(contact_email, ' ')) as contact_email, contract_start_dt, contract_end_dt,
        upper(trim(payment_terms, ' ')) as payment_terms, preferred_flag,
        upper(trim(reliability_tier, ' ')) as reliability_tier, reliability_score, is_active, extract_date
    from supplier_feed
    where supplier_id is not null and supplier_name is not null
      and supplier_type in ('DISTRIBUTOR', 'MANUFACTURER', 'GPO', 'WHOLESALER')
),
per_extract as (
    select * exclude (rn) from (
        select *, row_number() over (partition by supplier_id, extract_date
            order by reliability_score desc nulls last, reliability_tier desc nulls last, is_active desc nulls last,
                     contact_email desc nulls last, supplier_name asc nulls last, city asc nulls last,
                     payment_terms asc nulls last, supplier_type asc nulls last, state asc nulls last,
                     country asc nulls last) as rn
        from stg_sup) where rn = 1
),
flagged as (
    select *, lag(reliability_tier) over w as p_tier, lag(reliability_score) over w as p_score,
        lag(is_active) over w as p_active, lag(contact_email) over w as p_email,
        row_number() over w as n
    from per_extract window w as (partition by supplier_id order by extract_date)
),
versions as (
    select * , extract_date::timestamp as valid_from from flagged
    where n = 1 or reliability_tier is distinct from p_tier or reliability_score is distinct from p_score
       or is_active is distinct from p_active or contact_email is distinct from p_email
),
supplier_snapshot as (
    select supplier_id, supplier_name, supplier_type, country, state, city, contact_email, contract_start_dt,
        contract_end_dt, payment_terms, preferred_flag, reliability_tier, reliability_score, is_active, valid_from,
        lead(valid_from) over (partition by supplier_id order by valid_from) as valid_to
    from versions
)
"""


def _with(*ctes: str) -> str:
    return "with " + ",\n".join(c.strip() for c in ctes) + "\n"


INVENTORY_QUARANTINE = """
select *, case when item_id is null then 'MISSING_ITEM_ID' when hospital_id is null then 'MISSING_HOSPITAL_ID'
               when quantity_on_hand < 0 then 'NEGATIVE_QUANTITY' else 'INVALID_UNIT_COST' end as quarantine_reason,
       '2025-01-01' as run_date
from inventory_feed
where item_id is null or hospital_id is null or quantity_on_hand < 0 or unit_cost < 0
"""

SHIPMENT_QUARANTINE = f"""
select *, case when id is null then 'MISSING_SHIPMENT_ID' when vendor is null then 'MISSING_VENDOR'
               when {_SHIP_DATE.format(c='po_sent_to_vendor_date')} is null then 'INVALID_SHIP_DATE'
               else 'INVALID_SCHED_DATE' end as quarantine_reason,
       '2025-01-01' as run_date
from shipment_feed
where id is null or vendor is null or {_SHIP_DATE.format(c='po_sent_to_vendor_date')} is null
   or {_SHIP_DATE.format(c='scheduled_delivery_date')} is null
"""

PROCUREMENT_QUARANTINE = """
select *, case when order_id is null then 'MISSING_ORDER_ID' when product_name is null then 'MISSING_PRODUCT'
               else 'INVALID_QUANTITY' end as quarantine_reason,
       '2025-01-01' as run_date
from procurement_feed
where order_id is null or product_name is null or order_item_quantity <= 0
"""

CURATE_INVENTORY = _with(_INVENTORY_ROWS) + "select * from curated_inventory"

INVENTORY_KPIS = _with(_INVENTORY_ROWS) + """
select record_date, category, hospital_id, count(*) as total_skus,
    count(*) filter (where stock_status = 'STOCKOUT') as stockout_count,
    count(*) filter (where is_critical_shortage) as critical_shortage_count,
    sum(quantity_on_hand) as total_units_on_hand, sum(inventory_value) as total_inventory_value,
    avg(restock_urgency_score) as avg_urgency_score,
    round(100.0 * (count(*) - count(*) filter (where stock_status = 'STOCKOUT')) / count(*), 2)
        as inventory_fill_rate_pct,
    round(100.0 * count(*) filter (where stock_status = 'STOCKOUT') / count(*), 2) as stockout_pct,
    'INVENTORY' as kpi_category, '2025-01-01' as etl_run_date
from curated_inventory group by all
"""

STAGE_INVENTORY = _with(_INVENTORY_ROWS) + """
select inventory_id, product_id, hospital_id, supplier_id, product_name, category, quantity_on_hand, reorder_level,
    safety_stock, unit_cost::decimal(10,4) as unit_cost, inventory_value::decimal(14,2) as inventory_value,
    last_restocked_dt, record_date, stock_status, is_critical_shortage, restock_urgency_score, days_since_restock,
    etl_run_date, etl_load_ts
from curated_inventory
where inventory_id is not null and product_id is not null and hospital_id is not null and record_date is not null
  and quantity_on_hand >= 0
"""

VALUE_BY_CATEGORY = _with(_INVENTORY_ROWS) + """
, day as (select * from curated_inventory where record_date = (select max(record_date) from curated_inventory))
select category, sum(inventory_value) as inventory_value,
    case when sum(sum(inventory_value)) over () = 0 then null
         else round(100.0 * sum(inventory_value) / sum(sum(inventory_value)) over (), 2) end as share_pct
from day group by category
"""

HOSPITAL_CATEGORY_MATRIX = _with(_INVENTORY_ROWS) + """
, m as (select hospital_id, category,
        round(100.0 * count(*) filter (where stock_status <> 'STOCKOUT') / count(*), 2) as fill_rate_pct
    from curated_inventory group by all)
select *, case when fill_rate_pct >= 95 then 'GREEN' when fill_rate_pct >= 90 then 'AMBER' else 'RED' end as band
from m
"""

TOP_URGENT_SKUS = _with(_INVENTORY_ROWS) + """
select row_number() over (order by restock_urgency_score desc, quantity_on_hand asc, inventory_id asc)::int as rank,
    inventory_id, product_id, hospital_id, stock_status, restock_urgency_score, quantity_on_hand
from curated_inventory where record_date = (select max(record_date) from curated_inventory)
order by rank limit 10
"""

DAILY_FILL_TREND = _with(_INVENTORY_ROWS) + """
, days as (select unnest(generate_series((select max(record_date) from curated_inventory) - interval 29 day,
                                        (select max(record_date) from curated_inventory), interval 1 day))::date as d)
select d as record_date, count(i.inventory_id) as sku_count,
    case when count(i.inventory_id) = 0 then null
         else round(100.0 * count(*) filter (where i.stock_status <> 'STOCKOUT') / count(i.inventory_id), 2) end
        as fill_rate_pct
from days left join curated_inventory i on i.record_date = days.d group by d
"""

SHORTAGE_ALERTS = _with(_INVENTORY_ROWS) + """
select inventory_id, product_id, product_name, hospital_id, category, stock_status, quantity_on_hand, safety_stock,
    restock_urgency_score
from curated_inventory
where record_date = (select max(record_date) from curated_inventory) and is_critical_shortage
"""

STOCKOUT_GAUGE = _with(_INVENTORY_ROWS) + """
select record_date, count(*) as sku_count,
    round(100.0 * count(*) filter (where stock_status = 'STOCKOUT') / count(*), 2) as stockout_pct,
    2.0 as target_pct,
    round(100.0 * count(*) filter (where stock_status = 'STOCKOUT') / count(*), 2) <= 2 as meets_target
from curated_inventory where record_date = (select max(record_date) from curated_inventory) group by record_date
"""

LATEST_STOCK_POSITION = _with(_INVENTORY_ROWS) + """
, dated as (select * from curated_inventory where record_date is not null)
select product_id, hospital_id, record_date, quantity_on_hand, stock_status, restock_urgency_score, inventory_value,
    days_observed, ((select max(record_date) from dated) - record_date)::int as days_stale
from (select *, count(*) over (partition by product_id, hospital_id) as days_observed,
             row_number() over (partition by product_id, hospital_id order by record_date desc) as rn
      from dated) where rn = 1
"""

VISIBLE_ROWS = _with(_INVENTORY_ROWS) + """
, g as (select upper(trim(role, ' ')) as role, upper(trim(hospital_id, ' ')) as hospital_id
        from report_grants where principal = 'user0002@corp.example')
select inventory_id, product_id, hospital_id, supplier_id, product_name, category, quantity_on_hand, stock_status,
    inventory_value, record_date
from curated_inventory i
where exists (select 1 from g where role = 'EXECUTIVE')
   or i.hospital_id in (select hospital_id from g where role = 'OPERATIONAL')
"""

INVENTORY_TURNOVER = _with(_INVENTORY_ROWS) + """
, daily as (select record_date, category, sum(inventory_value) as v from curated_inventory
            where record_date is not null group by all),
monthly as (select date_trunc('month', record_date)::date as month_start, category, avg(v) as avg_inventory_value
            from daily group by all),
costs as (select month_start, upper(trim(category, ' ')) as c, any_value(cogs) filter (where cogs is not null) as cogs
          from category_cogs group by all)
select m.month_start, m.category, m.avg_inventory_value, costs.cogs,
    case when m.avg_inventory_value = 0 then null else costs.cogs / m.avg_inventory_value end as turnover_ratio
from monthly m left join costs on costs.month_start = m.month_start and costs.c = m.category
"""

PARTITION_PRESENCE_CHECK = _with(_INVENTORY_ROWS) + """
select unnest(generate_series(date '2023-01-01', date '2024-12-31', interval 1 day))::date as missing_date
except
select record_date from curated_inventory
"""

LIFE_CRITICAL_SHORTAGES = _with(_INVENTORY_ROWS, _PRODUCT_DIM) + """
, r as (select i.* from curated_inventory i join dim_product p on p.product_id = i.product_id where p.is_critical)
select record_date, count(*) as critical_rows,
    count(*) filter (where stock_status in ('STOCKOUT', 'CRITICAL_LOW')) as shortage_count,
    round(100.0 * count(*) filter (where stock_status = 'STOCKOUT') / count(*), 2) as stockout_pct,
    count(*) filter (where stock_status in ('STOCKOUT', 'CRITICAL_LOW')) = 0
        and count(*) filter (where stock_status = 'STOCKOUT') = 0 as meets_target
from r group by record_date
"""

ORPHAN_KEY_REPORT = _with(_INVENTORY_ROWS, _HOSPITAL_DIM) + """
select hospital_id, count(*) as row_count from curated_inventory i
where hospital_id is not null and record_date is not null and quantity_on_hand >= 0
  and not exists (select 1 from dim_hospital d where d.hospital_id = i.hospital_id)
group by hospital_id
"""

SHIPMENT_KPIS = _with(_SHIPMENT_ROWS) + """
select date_trunc('month', ship_date)::timestamp as month, priority, carrier, count(*) as total_shipments,
    count(*) filter (where is_sla_met) as on_time_count, count(*) filter (where not is_sla_met) as delayed_count,
    avg(actual_transit_days) as avg_delivery_days, avg(delivery_delay_days) as avg_delay_days,
    sum(shipment_cost) as total_shipment_cost, avg(cost_per_unit) as avg_cost_per_unit,
    round(100.0 * count(*) filter (where is_sla_met) / count(*), 2) as shipment_sla_pct,
    'SHIPMENT' as kpi_category, '2025-01-01' as etl_run_date
from delivered group by all
"""

SHIPMENT_CARDS = _with(_SHIPMENT_ROWS) + """
select count(*) as total_shipments, count(actual_delivery_date) as delivered,
    round(100.0 * count(*) filter (where actual_delivery_date is not null and is_sla_met)
          / nullif(count(actual_delivery_date), 0), 2) as sla_pct,
    count(*) filter (where actual_delivery_date is not null and not is_sla_met) as delayed_count,
    round(avg(actual_transit_days) filter (where actual_delivery_date is not null), 2) as avg_delivery_days
from curated_shipments
"""

DELAYS_BY_CARRIER = _with(_SHIPMENT_ROWS) + """
, g as (select carrier, count(*) as delivered, count(*) filter (where not is_sla_met) as delayed_count
        from delivered group by carrier)
select carrier, delivered, delayed_count,
    row_number() over (order by delayed_count desc, carrier asc nulls last)::int as rank
from g
"""

SLA_BY_PRIORITY_MONTH = _with(_SHIPMENT_ROWS) + """
select date_trunc('month', ship_date)::date as month_start, priority, count(*) as delivered,
    round(100.0 * count(*) filter (where is_sla_met) / count(*), 2) as sla_pct
from delivered where ship_date is not null group by all
"""

SLA_BY_SEGMENT = _with(_SHIPMENT_ROWS) + """
, s as (
    select 'priority' as segment_type, priority as segment_value, is_sla_met, actual_transit_days from delivered
    union all select 'carrier', carrier, is_sla_met, actual_transit_days from delivered
    union all select 'hospital_id', hospital_id, is_sla_met, actual_transit_days from delivered
), g as (
    select segment_type, segment_value, count(*) as delivered,
        round(100.0 * count(*) filter (where is_sla_met) / count(*), 2) as sla_pct,
        round(avg(actual_transit_days), 2) as avg_transit_days
    from s group by all
)
select *, case when segment_type = 'priority' and segment_value = 'STANDARD' then 5
               when segment_type = 'priority' and segment_value = 'CRITICAL' then 2 end as transit_target_days,
    avg_transit_days <= case when segment_type = 'priority' and segment_value = 'STANDARD' then 5
                             when segment_type = 'priority' and segment_value = 'CRITICAL' then 2 end
        as meets_transit_target
from g
"""

DELAYED_TREND = _with(_SHIPMENT_ROWS) + """
, m as (select date_trunc('month', ship_date)::date as month_start,
            count(*) filter (where delivery_delay_days > 0) as delayed_count
        from delivered where ship_date is not null group by all),
spine as (select unnest(generate_series((select min(month_start) from m), (select max(month_start) from m),
                                        interval 1 month))::date as month_start),
f as (select spine.month_start, coalesce(m.delayed_count, 0) as delayed_count
      from spine left join m using (month_start))
select month_start, delayed_count, delayed_count - lag(delayed_count) over (order by month_start) as change,
    case when lag(delayed_count) over (order by month_start) = 0 then null
         else round(100.0 * (delayed_count - lag(delayed_count) over (order by month_start))
                    / lag(delayed_count) over (order by month_start), 2) end as pct_change
from f
"""

MONTHLY_TREND = _with(_INVENTORY_ROWS, _SHIPMENT_ROWS) + """
, months as (select unnest(generate_series(date '2024-07-01', date '2024-12-01', interval 1 month))::date as month_start),
i as (select date_trunc('month', record_date)::date as month_start,
          round(100.0 * count(*) filter (where stock_status <> 'STOCKOUT') / count(*), 2) as fill_rate_pct
      from curated_inventory where record_date is not null group by all),
s as (select date_trunc('month', ship_date)::date as month_start,
          round(100.0 * count(*) filter (where is_sla_met) / count(*), 2) as sla_pct
      from delivered where ship_date is not null group by all)
select months.month_start, i.fill_rate_pct, s.sla_pct
from months left join i using (month_start) left join s using (month_start)
"""

PROCUREMENT_KPIS = _with(_PROCUREMENT_ROWS) + """
select date_trunc('month', order_date)::timestamp as month, category, count(*) as total_orders,
    sum(total_order_value) as actual_spend, sum(budget_amount) as budget_spend,
    avg(cost_variance_pct) as avg_cost_variance_pct, sum(quantity_ordered) as total_units_ordered,
    round(case when sum(budget_amount) = 0 then null
               else 100.0 * (sum(total_order_value) - sum(budget_amount)) / sum(budget_amount) end, 2)
        as total_cost_variance_pct,
    'PROCUREMENT' as kpi_category, '2025-01-01' as etl_run_date
from curated_procurement group by all
"""

ORDER_SPEND_ROLLUP = _with(_PROCUREMENT_ROWS) + """
, lines as (select distinct on (order_item_id) * from po_rows)
select l.purchase_order_id, count(distinct l.order_item_id) as line_count, sum(l.quantity_ordered) as total_units,
    round(sum(coalesce(l.total_order_value, 0)), 2) as total_value,
    any_value(coalesce(k.total_order_value, 0)) as kept_value,
    round(round(sum(coalesce(l.total_order_value, 0)), 2) - any_value(coalesce(k.total_order_value, 0)), 2)
        as lost_value
from lines l join curated_procurement k on k.purchase_order_id = l.purchase_order_id
group by l.purchase_order_id
"""

QUARANTINE_SUMMARY = f"""
with tagged as (
    select 'inventory' as feed, landed_at,
        case when item_id is null then 'MISSING_ITEM_ID' when hospital_id is null then 'MISSING_HOSPITAL_ID'
             when quantity_on_hand < 0 then 'NEGATIVE_QUANTITY' when unit_cost < 0 then 'INVALID_UNIT_COST' end as r
    from inventory_feed
    union all
    select 'shipments', landed_at,
        case when id is null then 'MISSING_SHIPMENT_ID' when vendor is null then 'MISSING_VENDOR'
             when {_SHIP_DATE.format(c='po_sent_to_vendor_date')} is null then 'INVALID_SHIP_DATE'
             when {_SHIP_DATE.format(c='scheduled_delivery_date')} is null then 'INVALID_SCHED_DATE' end
    from shipment_feed
    union all
    select 'procurement', landed_at,
        case when order_id is null then 'MISSING_ORDER_ID' when product_name is null then 'MISSING_PRODUCT'
             when order_item_quantity <= 0 then 'INVALID_QUANTITY' end
    from procurement_feed
), g as (
    select feed, r as quarantine_reason, count(*) as rejected_rows, min(landed_at) as first_landed_at,
        max(landed_at) as last_landed_at, sum(count(*)) over (partition by feed) as feed_rows
    from tagged group by feed, r
)
select feed, quarantine_reason, rejected_rows, first_landed_at, last_landed_at,
    round(100.0 * rejected_rows / feed_rows, 2) as share_pct
from g where quarantine_reason is not null
"""

FACILITY_CODE_COLLISIONS = """
with t as (
    select country as t from shipment_feed where country is not null
    union select coalesce(customer_state, 'UNK') from procurement_feed
), p as (
    select distinct 'HOSP-' || upper(substr(regexp_replace(t, '[^A-Za-z]', '', 'g'), 1, 4)) as hospital_id,
        upper(trim(t, ' ')) as name
    from t
)
select hospital_id, list_sort(list(name)) as members, count(*)::int as member_count
from p group by hospital_id having count(*) >= 2
"""

SOURCE_FRESHNESS = """
with f as (
    select 'inventory' as source, max(landed_at) as max_loaded_at from inventory_feed
    union all select 'shipments', max(landed_at) from shipment_feed
    union all select 'procurement', max(landed_at) from procurement_feed
)
select source, max_loaded_at,
    (epoch(timestamptz '2025-01-02 00:00:00+00') - epoch(max_loaded_at)) / 3600.0 as age_hours,
    case when max_loaded_at is null
           or (epoch(timestamptz '2025-01-02 00:00:00+00') - epoch(max_loaded_at)) / 3600.0 > 49 then 'ERROR'
         when (epoch(timestamptz '2025-01-02 00:00:00+00') - epoch(max_loaded_at)) / 3600.0 > 25 then 'WARN'
         else 'PASS' end as status
from f
"""

FEED_PRESENCE_CHECK = """
select feed, n > 0 as row_present, case when n > 0 then 'OK' else 'MISSING' end as status
from (select 'inventory' as feed, (select count(*) from inventory_feed) as n
      union all select 'shipments', (select count(*) from shipment_feed)
      union all select 'procurement', (select count(*) from procurement_feed)
      union all select 'suppliers', (select count(*) from supplier_feed))
"""

STAGE_SUPPLIERS = _with(_SUPPLIER_HISTORY.split("per_extract as")[0].rstrip().rstrip(",")) + "select * from stg_sup"

SUPPLIER_SNAPSHOT = _with(_SUPPLIER_HISTORY) + "select * from supplier_snapshot"

DIM_SUPPLIER = _with(_SUPPLIER_HISTORY) + """
select md5(supplier_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) as supplier_key,
    supplier_id, supplier_name, supplier_type, country, state, city, contact_email, contract_start_dt,
    contract_end_dt, payment_terms, preferred_flag, reliability_tier, reliability_score, is_active,
    valid_from as effective_start_dt, valid_to as effective_end_dt, valid_to is null as is_current
from supplier_snapshot
"""

SUPPLIER_TIER_CHANGES = _with(_SUPPLIER_HISTORY) + """
, v as (select supplier_id, valid_from as changed_at,
            lag(reliability_tier) over w as old_tier, reliability_tier as new_tier,
            lag(reliability_score) over w as old_score, reliability_score as new_score,
            row_number() over w as n
        from supplier_snapshot window w as (partition by supplier_id order by valid_from)),
r as (select *, case old_tier when 'PLATINUM' then 4 when 'GOLD' then 3 when 'SILVER' then 2
                              when 'WATCH_LIST' then 1 end as o,
             case new_tier when 'PLATINUM' then 4 when 'GOLD' then 3 when 'SILVER' then 2
                           when 'WATCH_LIST' then 1 end as nw
      from v where n > 1 and old_tier is distinct from new_tier)
select supplier_id, changed_at, old_tier, new_tier, old_score, new_score,
    case when o is null or nw is null then 'OTHER' when nw > o then 'UP' when nw < o then 'DOWN' else 'OTHER' end
        as direction
from r
"""

DIM_HOSPITAL = _with(_HOSPITAL_DIM) + "select * from dim_hospital"

DIM_PRODUCT = _with(_PRODUCT_DIM) + "select * from dim_product"


# The inventory fact after loading every UTC landing day in order, each day curated and staged alone.
_INVENTORY_FACT = """
inv_batch_ranked as (
    select *, (landed_at at time zone 'UTC')::date as batch, row_number() over (
        partition by (landed_at at time zone 'UTC')::date, inventory_id
        order by days_since_restock asc nulls last, landed_at desc nulls last, quantity_on_hand desc nulls last,
                 inventory_id desc nulls last, product_id desc nulls last, hospital_id desc nulls last, supplier_id desc nulls last, product_name desc nulls last, category desc nulls last, quantity_on_hand desc nulls last, reorder_level desc nulls last, safety_stock desc nulls last, unit_cost desc nulls last, last_restocked_dt desc nulls last, record_date desc nulls last, stock_status desc nulls last, days_since_restock desc nulls last, inventory_value desc nulls last, stock_status in ('STOCKOUT', 'CRITICAL_LOW') desc nulls last) as rn
    from inv_rows
),
inv_batch_staged as (
    select * from inv_batch_ranked
    where rn = 1 and inventory_id is not null and product_id is not null and hospital_id is not null
      and record_date is not null and quantity_on_hand >= 0
),
all_batches as (select distinct (landed_at at time zone 'UTC')::date as batch from inventory_feed),
batch_max as (
    select b.batch, max(s.record_date) as bmax
    from all_batches b left join inv_batch_staged s on s.batch = b.batch group by b.batch
),
marks as (
    select batch, max(bmax) over (order by batch rows between unbounded preceding and 1 preceding) as mark,
        row_number() over (order by batch) = 1 as is_first
    from batch_max
),
contributed as (
    select s.* from inv_batch_staged s join marks m on m.batch = s.batch
    where m.is_first or m.mark is null or s.record_date > m.mark
),
fact_rows as (
    select * exclude (rn2) from (
        select *, row_number() over (partition by inventory_id order by batch desc) as rn2 from contributed
    ) where rn2 = 1
),
fact_inventory as (
    select case when f.record_date between date '2006-01-01' and date '2030-12-31'
                then (year(f.record_date) * 10000 + month(f.record_date) * 100 + day(f.record_date))::int end
               as date_key,
        h.hospital_key, p.product_key, sup.supplier_key, f.inventory_id, f.quantity_on_hand, f.reorder_level,
        f.safety_stock, f.unit_cost::decimal(10,4) as unit_cost, f.inventory_value::decimal(14,2) as inventory_value,
        f.last_restocked_dt, f.days_since_restock,
        case f.stock_status when 'STOCKOUT' then 100 when 'CRITICAL_LOW' then 80 when 'LOW' then 50 else 10 end
            as restock_urgency_score,
        f.stock_status, f.stock_status in ('STOCKOUT', 'CRITICAL_LOW') as is_critical_shortage, f.record_date,
        now() at time zone 'UTC' as etl_load_ts, now() at time zone 'UTC' as updated_at
    from fact_rows f
    left join (select hospital_id, hospital_key from dim_hospital where is_active) h on h.hospital_id = f.hospital_id
    left join dim_product p on p.product_id = f.product_id
    left join (select supplier_id, md5(supplier_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) as supplier_key
               from supplier_snapshot where valid_to is null) sup on sup.supplier_id = f.supplier_id
)
"""

_STAGED_INVENTORY = """
stg_inventory as (
    select * from curated_inventory
    where inventory_id is not null and product_id is not null and hospital_id is not null
      and record_date is not null and quantity_on_hand >= 0
)
"""

LOAD_FACT_INVENTORY = _with(_INVENTORY_ROWS, _HOSPITAL_DIM, _PRODUCT_DIM, _SUPPLIER_HISTORY, _INVENTORY_FACT) + \
    "select * from fact_inventory"

DAILY_INVENTORY_SUMMARY = _with(_INVENTORY_ROWS, _HOSPITAL_DIM, _PRODUCT_DIM, _SUPPLIER_HISTORY, _INVENTORY_FACT) + """
select record_date as kpi_date, hospital_key, count(*) as total_skus,
    count(*) filter (where stock_status = 'STOCKOUT') as stockout_count,
    count(*) filter (where is_critical_shortage) as critical_shortage_count,
    sum(quantity_on_hand) as total_units_on_hand, sum(inventory_value)::double as total_inventory_value,
    round(100.0 * (count(*) - count(*) filter (where stock_status = 'STOCKOUT')) / count(*), 2)
        as inventory_fill_rate_pct,
    round(100.0 * count(*) filter (where stock_status = 'STOCKOUT') / count(*), 2) as stockout_pct
from fact_inventory group by record_date, hospital_key
"""

LATE_ROWS_LOST = _with(_INVENTORY_ROWS, _HOSPITAL_DIM, _PRODUCT_DIM, _SUPPLIER_HISTORY, _INVENTORY_FACT,
                       _STAGED_INVENTORY) + """
, raw_keys as (
    select concat_ws('-', upper(trim(item_id, ' ')), upper(trim(hospital_id, ' ')),
               strftime(coalesce(try_strptime(record_date, '%Y-%m-%d'),
                                 try_strptime(record_date, '%m/%d/%Y'))::date, '%Y%m%d')) as inventory_id,
        landed_at
    from inventory_feed
),
landed as (select inventory_id, max(landed_at) as landed_at from raw_keys group by inventory_id),
lost as (
    select t.inventory_id, t.record_date,
        case when g.inventory_id is null then 'MISSING'
             when t.quantity_on_hand is distinct from g.quantity_on_hand
               or t.stock_status is distinct from g.stock_status then 'STALE' end as reason
    from stg_inventory t left join fact_inventory g on g.inventory_id = t.inventory_id
)
select lost.inventory_id, lost.record_date, reason, landed.landed_at,
    ((landed.landed_at at time zone 'UTC')::date - lost.record_date)::int as lag_days
from lost left join landed on landed.inventory_id = lost.inventory_id
where reason is not null
"""

INVENTORY_SUPPLIER_AS_OF = _with(_INVENTORY_ROWS, _SUPPLIER_HISTORY, _STAGED_INVENTORY) + """
select i.inventory_id, i.record_date, i.supplier_id,
    md5(v.supplier_id || '-' || strftime(v.valid_from, '%Y-%m-%d %H:%M:%S')) as supplier_key,
    v.reliability_tier, v.reliability_score, case when v.supplier_id is null then null else v.valid_to is null end
        as is_current_version
from stg_inventory i
left join supplier_snapshot v
  on v.supplier_id = i.supplier_id and v.valid_from <= i.record_date::timestamp
 and (v.valid_to is null or i.record_date::timestamp < v.valid_to)
"""


# The shipment fact's rows after loading every UTC landing day in order (without the supplier key,
# which needs the vendor code).
_SHIPMENT_FACT = """
shp_batch_ranked as (
    select *, (landed_at at time zone 'UTC')::date as batch, row_number() over (
        partition by (landed_at at time zone 'UTC')::date, shipment_id
        order by actual_delivery_date desc nulls last, landed_at desc nulls last,
                 shipment_id desc nulls last, supplier_name desc nulls last, hospital_id desc nulls last, destination_country desc nulls last, carrier desc nulls last, product_name desc nulls last, product_group_raw desc nulls last, priority desc nulls last, sla_days desc nulls last, ship_date desc nulls last, expected_delivery_date desc nulls last, actual_delivery_date desc nulls last, planned_transit_days desc nulls last, actual_transit_days desc nulls last, delivery_delay_days desc nulls last, sla_met desc nulls last, performance desc nulls last, is_critical desc nulls last, quantity_shipped desc nulls last, shipment_cost desc nulls last, cost_per_unit desc nulls last, freight_cost desc nulls last) as rn
    from shp_ordered
),
shp_batch_staged as (
    select upper(trim(shipment_id, ' ')) as sid, batch, landed_at, upper(trim(supplier_name, ' ')) as supplier_name,
        upper(trim(hospital_id, ' ')) as hospital_id, upper(trim(destination_country, ' ')) as destination_country,
        ship_date, expected_delivery_date, actual_delivery_date, priority, carrier, performance, product_name,
        product_group_raw, quantity_shipped,
        round(shipment_cost::decimal(38,10), 2)::decimal(12,2) as shipment_cost,
        round(cost_per_unit::decimal(38,10), 4)::decimal(10,4) as cost_per_unit,
        round(freight_cost::decimal(38,10), 2)::decimal(12,2) as freight_cost,
        planned_transit_days, actual_transit_days, delivery_delay_days, sla_days, sla_met as is_sla_met, is_critical
    from shp_batch_ranked
    where rn = 1 and ship_date is not null and carrier is not null and carrier not in ('N/A', 'TBD', 'UNKNOWN')
),
shp_batch_one as (
    select * exclude (rn2) from (
        select *, row_number() over (partition by batch, sid
            order by actual_delivery_date desc nulls last, landed_at desc nulls last, sid desc nulls last,
                     supplier_name desc nulls last, hospital_id desc nulls last, destination_country desc nulls last,
                     ship_date desc nulls last, expected_delivery_date desc nulls last, priority desc nulls last,
                     carrier desc nulls last, performance desc nulls last, product_name desc nulls last,
                     product_group_raw desc nulls last, quantity_shipped desc nulls last,
                     shipment_cost desc nulls last, cost_per_unit desc nulls last, freight_cost desc nulls last,
                     planned_transit_days desc nulls last, actual_transit_days desc nulls last,
                     delivery_delay_days desc nulls last, sla_days desc nulls last, is_sla_met desc nulls last,
                     is_critical desc nulls last) as rn2
        from shp_batch_staged) where rn2 = 1
),
shp_all_batches as (select distinct (landed_at at time zone 'UTC')::date as batch from shipment_feed),
shp_marks as (
    select b.batch,
        coalesce(max(max(s.ship_date)) over (order by b.batch rows between unbounded preceding and 1 preceding),
                 date '2006-01-01') as mark,
        row_number() over (order by b.batch) = 1 as is_first
    from shp_all_batches b left join shp_batch_one s on s.batch = b.batch group by b.batch
),
fact_shipments as (
    select f.*, h.hospital_key from (
        select s.*, row_number() over (partition by s.sid order by s.batch desc) as rn3
        from shp_batch_one s join shp_marks m on m.batch = s.batch
        where m.is_first or s.ship_date > m.mark
    ) f
    left join (select hospital_id, hospital_key from dim_hospital where is_active) h on h.hospital_id = f.hospital_id
    where rn3 = 1
)
"""

_DAILY_SIDES = """
inv_side as (
    select record_date as kpi_date, hospital_key, count(*) as total_skus,
        count(*) filter (where stock_status = 'STOCKOUT') as stockout_count,
        count(*) filter (where is_critical_shortage) as critical_shortage_count,
        sum(quantity_on_hand) as total_units_on_hand, sum(inventory_value)::double as total_inventory_value,
        round(100.0 * (count(*) - count(*) filter (where stock_status = 'STOCKOUT')) / count(*), 2)
            as inventory_fill_rate_pct,
        round(100.0 * count(*) filter (where stock_status = 'STOCKOUT') / count(*), 2) as stockout_pct
    from fact_inventory group by record_date, hospital_key
),
ship_side as (
    select ship_date as kpi_date, hospital_key, count(*) as total_shipments,
        count(*) filter (where is_sla_met) as on_time_count, count(*) filter (where not is_sla_met) as delayed_count,
        round(avg(actual_transit_days), 2) as avg_delivery_days,
        round(100.0 * count(*) filter (where is_sla_met) / count(*), 2) as shipment_sla_pct,
        sum(shipment_cost)::double as total_shipment_cost
    from fact_shipments where actual_delivery_date is not null group by ship_date, hospital_key
),
summary as (
    select coalesce(i.kpi_date, s.kpi_date) as kpi_date, coalesce(i.hospital_key, s.hospital_key) as hospital_key,
        i.total_skus, i.stockout_count, i.critical_shortage_count, i.total_units_on_hand, i.total_inventory_value,
        i.inventory_fill_rate_pct, i.stockout_pct, s.total_shipments, s.on_time_count, s.delayed_count,
        s.avg_delivery_days, s.shipment_sla_pct, s.total_shipment_cost,
        round(0.4 * coalesce(i.inventory_fill_rate_pct, 0) + 0.6 * coalesce(s.shipment_sla_pct, 0), 2)
            as operational_health_score
    from inv_side i full join ship_side s on i.kpi_date = s.kpi_date and i.hospital_key = s.hospital_key
)
"""

_MARTS = (_INVENTORY_ROWS, _SHIPMENT_ROWS, _HOSPITAL_DIM, _PRODUCT_DIM, _SUPPLIER_HISTORY, _INVENTORY_FACT,
          _SHIPMENT_FACT, _DAILY_SIDES)

DAILY_SHIPMENT_SUMMARY = _with(*_MARTS) + "select * from ship_side"

OPERATIONAL_SUMMARY = _with(*_MARTS) + "select * from summary"

HOSPITAL_HEALTH_RANKING = _with(*_MARTS) + """
, g as (select hospital_key, count(*) as days, round(avg(operational_health_score), 2) as avg_health_score,
            min(operational_health_score) as min_health_score, max(operational_health_score) as max_health_score
        from summary where hospital_key is not null group by hospital_key)
select *, row_number() over (order by avg_health_score desc nulls last, hospital_key asc)::int as rank from g
"""

EXECUTIVE_CARDS = _with(*_MARTS) + """
, i as (select count(*) as n, count(*) filter (where stock_status <> 'STOCKOUT') as in_stock,
            count(*) filter (where is_critical_shortage) as shortages
        from fact_inventory where date_trunc('month', record_date) = date '2024-12-01'),
s as (select count(*) as n, count(*) filter (where is_sla_met) as on_time
      from fact_shipments where actual_delivery_date is not null and date_trunc('month', ship_date) = date '2024-12-01'),
c as (select case when i.n > 0 then round(100.0 * i.in_stock / i.n, 2) end as fill_rate_pct,
             case when s.n > 0 then round(100.0 * s.on_time / s.n, 2) end as sla_pct,
             case when i.n > 0 then i.shortages end as critical_shortages
      from i, s)
select fill_rate_pct, sla_pct, critical_shortages,
    case when fill_rate_pct is null and sla_pct is null then null
         else round(0.4 * coalesce(fill_rate_pct, 0) + 0.6 * coalesce(sla_pct, 0), 2) end as health_score
from c
"""


# Statements below call spark_hash(text): Spark's Murmur3 string hash, which a caller registers in DuckDB.
_VENDOR_CODE = "'SUP-' || substr(abs(spark_hash({t})::bigint)::varchar, 1, 6)"

_CODED = f"""
coded_shipments as (
    select *, case when vendor is null then null else {_VENDOR_CODE.format(t='vendor')} end as supplier_id,
        case priority when 'CRITICAL' then 2 when 'HIGH' then 3 when 'STANDARD' then 5 when 'LOW' then 7 else 5 end
            as sla_threshold_days
    from curated_shipments
),
coded_delivered as (select * from coded_shipments where actual_delivery_date is not null),
coded_procurement as (
    select *, {_VENDOR_CODE.format(t='department_text')} as supplier_id from curated_procurement
),
reliability as (
    select supplier_id, supplier_name, count(*) as total_shipments,
        count(*) filter (where is_sla_met) as on_time_deliveries, avg(delivery_delay_days) as avg_delay_days,
        avg(cost_per_unit) as avg_cost_per_unit, sum(freight_cost) as total_freight_cost,
        round(100.0 * count(*) filter (where is_sla_met) / count(*), 2) as on_time_rate
    from coded_delivered group by supplier_id, supplier_name
),
scored as (
    select *, round(0.7 * on_time_rate + 0.3 * greatest(0, 100 - 10 * coalesce(avg_delay_days, 0)), 2)
        as reliability_score
    from reliability
),
supplier_kpis as (
    select *, case when reliability_score >= 90 then 'PLATINUM' when reliability_score >= 75 then 'GOLD'
                   when reliability_score >= 60 then 'SILVER' else 'WATCH_LIST' end as reliability_tier,
        'SUPPLIER' as kpi_category, '2025-01-01' as etl_run_date
    from scored
)
"""

_SHIPMENT_COLUMNS = """shipment_id, supplier_id, supplier_name, hospital_id, destination_country, carrier, product_name,
    product_group_raw, priority, sla_threshold_days, ship_date, expected_delivery_date, actual_delivery_date,
    planned_transit_days, actual_transit_days, delivery_delay_days, is_sla_met, delivery_performance, is_critical,
    quantity_shipped, shipment_cost, cost_per_unit, freight_cost"""

CURATE_SHIPMENTS = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED) + f"""
select {_SHIPMENT_COLUMNS}, '2025-01-01' as etl_run_date, 'shipment-curation' as etl_job_name,
    now() at time zone 'UTC' as etl_load_ts
from coded_shipments
"""

STAGE_SHIPMENTS = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED) + """
select upper(trim(shipment_id, ' ')) as shipment_id, supplier_id, supplier_name, upper(trim(hospital_id, ' ')) as hospital_id,
    upper(trim(destination_country, ' ')) as destination_country, ship_date, expected_delivery_date,
    actual_delivery_date, priority, carrier, delivery_performance, product_name, product_group_raw as product_group,
    quantity_shipped, shipment_cost::decimal(12,2) as shipment_cost, cost_per_unit::decimal(10,4) as cost_per_unit,
    freight_cost::decimal(12,2) as freight_cost, planned_transit_days, actual_transit_days, delivery_delay_days,
    sla_threshold_days, is_sla_met, is_critical, '2025-01-01' as etl_run_date,
    now() at time zone 'UTC' as etl_load_ts
from coded_shipments
where shipment_id is not null and supplier_id is not null and ship_date is not null and carrier is not null
  and carrier not in ('N/A', 'TBD', 'UNKNOWN')
"""

CURATE_PROCUREMENT = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED) + """
select purchase_order_id, hospital_id, supplier_id, order_date, ship_date, product_name, category, quantity_ordered,
    unit_price, total_order_value, budget_amount, cost_variance_pct, lead_time_days, po_status, approval_level,
    is_sla_met, '2025-01-01' as etl_run_date, 'procurement-curation' as etl_job_name,
    now() at time zone 'UTC' as etl_load_ts
from coded_procurement
"""

STAGE_PROCUREMENT = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED) + """
select purchase_order_id, hospital_id, supplier_id, product_name, category, order_date, ship_date, quantity_ordered,
    unit_price::decimal(10,4) as unit_price, total_order_value::decimal(14,2) as total_order_value,
    budget_amount::decimal(14,2) as budget_amount, cost_variance_pct::decimal(6,2) as cost_variance_pct,
    lead_time_days, po_status, approval_level, is_sla_met, '2025-01-01' as etl_run_date,
    now() at time zone 'UTC' as etl_load_ts
from coded_procurement
where purchase_order_id is not null and order_date is not null and quantity_ordered > 0
"""

FACT_PROCUREMENT = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED, _HOSPITAL_DIM, _PRODUCT_DIM,
                         _SUPPLIER_HISTORY) + """
, staged as (select * from coded_procurement
             where purchase_order_id is not null and order_date is not null and quantity_ordered > 0),
by_name as (select product_name, min(product_id) as product_id from dim_product
            where product_name is not null group by product_name)
select case when s.order_date between date '2006-01-01' and date '2030-12-31'
            then (year(s.order_date) * 10000 + month(s.order_date) * 100 + day(s.order_date))::int end
           as order_date_key,
    sup.supplier_key, h.hospital_key, md5(n.product_id) as product_key, s.purchase_order_id, s.quantity_ordered,
    s.unit_price::decimal(10,4) as unit_price, s.total_order_value::decimal(14,2) as total_order_value,
    s.budget_amount::decimal(14,2) as budget_amount, s.cost_variance_pct::decimal(6,2) as cost_variance_pct,
    s.lead_time_days::smallint as lead_time_days, s.po_status, s.approval_level, s.is_sla_met, s.order_date,
    date '2025-01-01' as etl_run_date, now() at time zone 'UTC' as etl_load_ts
from staged s
left join (select supplier_id, md5(supplier_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) as supplier_key
           from supplier_snapshot where valid_to is null) sup on sup.supplier_id = s.supplier_id
left join (select hospital_id, hospital_key from dim_hospital where is_active) h on h.hospital_id = s.hospital_id
left join by_name n on n.product_name = s.product_name
"""

SUPPLIER_RELIABILITY = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED) + "select * from supplier_kpis"

TIER_DISTRIBUTION = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED) + """
select reliability_tier, count(*) as supplier_count from supplier_kpis group by reliability_tier
"""

SUPPLIER_CARDS = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED) + """
select count(*) as supplier_count, round(avg(reliability_score), 2) as avg_score,
    count(*) filter (where reliability_tier = 'WATCH_LIST') as watch_list_count,
    round(avg(reliability_score), 2) >= 85 as target_met
from supplier_kpis
"""

SUPPLIER_RANKING = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED) + """
select * from (
    select 'TOP' as side, row_number() over (order by reliability_score desc nulls last, supplier_id asc nulls last,
                                             supplier_name asc nulls last)::int as rank,
        supplier_id, supplier_name, reliability_score, reliability_tier from supplier_kpis) where rank <= 10
union all
select * from (
    select 'BOTTOM' as side, row_number() over (order by reliability_score asc nulls last, supplier_id asc nulls last,
                                                supplier_name asc nulls last)::int as rank,
        supplier_id, supplier_name, reliability_score, reliability_tier from supplier_kpis) where rank <= 10
"""

WATCH_LIST = _with(_SHIPMENT_ROWS, _PROCUREMENT_ROWS, _CODED) + """
select supplier_id, supplier_name, total_shipments, on_time_rate, reliability_score
from supplier_kpis where reliability_tier = 'WATCH_LIST'
"""

SUPPLIER_CODE_COLLISIONS = f"""
with t as (
    select vendor as t from shipment_feed where vendor is not null
    union select coalesce(department_name, 'UNKNOWN') from procurement_feed
), p as (select distinct {_VENDOR_CODE.format(t='t')} as code, upper(trim(t, ' ')) as name from t)
select 'CODE_SHARED' as kind, code as value, list_sort(list(name)) as members, count(*)::int as member_count
from p group by code having count(*) >= 2
union all
select 'NAME_SPLIT', name, list_sort(list(code)), count(*)::int from p group by name having count(*) >= 2
"""

KPI_SCORECARD = _with(*_MARTS, _PROCUREMENT_ROWS, _CODED) + """
, v as (
    select 'fill_rate' as kpi_name,
        round(100.0 * count(*) filter (where stock_status <> 'STOCKOUT') / count(*), 2) as value
    from curated_inventory
    union all select 'stockout_pct', round(100.0 * count(*) filter (where stock_status = 'STOCKOUT') / count(*), 2)
    from curated_inventory
    union all select 'sla_pct', round(100.0 * count(*) filter (where is_sla_met) / count(*), 2) from delivered
    union all select 'avg_delivery_days', round(avg(actual_transit_days), 2) from delivered
    union all select 'avg_reliability', round(avg(reliability_score), 2) from supplier_kpis
    union all select 'cost_variance_pct',
        round(100.0 * (sum(total_order_value) - sum(budget_amount)) / sum(budget_amount), 2) from curated_procurement
    union all select 'health_score', round(avg(operational_health_score), 2) from summary
)
select kpi_name, value,
    case kpi_name when 'fill_rate' then '>= 95' when 'stockout_pct' then '<= 2' when 'sla_pct' then '>= 90'
         when 'avg_delivery_days' then '<= 5' when 'avg_reliability' then '>= 85' when 'cost_variance_pct' then '-5 to 5'
         else '>= 88' end as target,
    case when value is null then 'OFF_TARGET'
         when kpi_name = 'fill_rate' and value < 90 then 'ALERT'
         when kpi_name = 'cost_variance_pct' and value > 10 then 'ALERT'
         when kpi_name = 'fill_rate' and value >= 95 then 'ON_TARGET'
         when kpi_name = 'stockout_pct' and value <= 2 then 'ON_TARGET'
         when kpi_name = 'sla_pct' and value >= 90 then 'ON_TARGET'
         when kpi_name = 'avg_delivery_days' and value <= 5 then 'ON_TARGET'
         when kpi_name = 'avg_reliability' and value >= 85 then 'ON_TARGET'
         when kpi_name = 'cost_variance_pct' and value between -5 and 5 then 'ON_TARGET'
         when kpi_name = 'health_score' and value >= 88 then 'ON_TARGET'
         else 'OFF_TARGET' end as status
from v
"""


PROCUREMENT_LEAD_TIME = """
with v as (
    select * from procurement_feed
    where order_id is not null and product_name is not null and coalesce(order_item_quantity > 0, true)
), lines as (select distinct on (order_item_id) * from v)
select upper(trim(shipping_mode, ' ')) as shipping_mode, upper(trim(department_name, ' ')) as department,
    count(*) as lines, round(avg(days_for_shipment_scheduled), 2) as avg_scheduled_days,
    round(avg(days_for_shipping_real), 2) as avg_real_days,
    round(avg(days_for_shipping_real - days_for_shipment_scheduled), 2) as avg_slip_days,
    round(100.0 * count(*) filter (where days_for_shipping_real > days_for_shipment_scheduled)
          / nullif(count(days_for_shipping_real - days_for_shipment_scheduled), 0), 2) as late_pct
from lines group by all
"""


def half_up(sql: str) -> str:
    """Rewrite every ``round(x, n)`` to round the decimal value of ``x`` half-up.

    DuckDB rounds the binary double (12.915 becomes 12.91); the queries round the
    decimal value half-up (12.915 becomes 12.92), which a cast through
    ``decimal(38,10)`` states.
    """
    out, i = [], 0
    while True:
        j = sql.find("round(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        out.append(sql[i:j])
        depth, k, comma = 0, j + len("round("), None
        while True:
            ch = sql[k]
            if ch == "(":
                depth += 1
            elif ch == ")":
                if depth == 0:
                    break
                depth -= 1
            elif ch == "," and depth == 0:
                comma = k
            k += 1
        arg, places = half_up(sql[j + 6:comma]), sql[comma + 1:k].strip()
        out.append(f"round(({arg})::decimal(38,10), {places})::double")
        i = k + 1


def statements() -> dict[str, str]:
    """Query name to DuckDB statement, for statements that need nothing beyond DuckDB."""
    return {name: half_up(sql) for name, sql in _STATEMENTS.items()}


def hashed_statements() -> dict[str, str]:
    """Statements that call ``spark_hash(text)``, which the caller registers in DuckDB."""
    return {name: half_up(sql) for name, sql in _HASHED.items()}


_HASHED = {
    "curate_shipments": CURATE_SHIPMENTS,
    "stage_shipments": STAGE_SHIPMENTS,
    "curate_procurement": CURATE_PROCUREMENT,
    "stage_procurement": STAGE_PROCUREMENT,
    "fact_procurement": FACT_PROCUREMENT,
    "supplier_reliability": SUPPLIER_RELIABILITY,
    "tier_distribution": TIER_DISTRIBUTION,
    "supplier_cards": SUPPLIER_CARDS,
    "supplier_ranking": SUPPLIER_RANKING,
    "watch_list": WATCH_LIST,
    "supplier_code_collisions": SUPPLIER_CODE_COLLISIONS,
    "kpi_scorecard": KPI_SCORECARD,
}


_STATEMENTS = {
        "inventory_quarantine": INVENTORY_QUARANTINE,
        "shipment_quarantine": SHIPMENT_QUARANTINE,
        "procurement_quarantine": PROCUREMENT_QUARANTINE,
        "curate_inventory": CURATE_INVENTORY,
        "inventory_kpis": INVENTORY_KPIS,
        "stage_inventory": STAGE_INVENTORY,
        "value_by_category": VALUE_BY_CATEGORY,
        "hospital_category_matrix": HOSPITAL_CATEGORY_MATRIX,
        "top_urgent_skus": TOP_URGENT_SKUS,
        "daily_fill_trend": DAILY_FILL_TREND,
        "shortage_alerts": SHORTAGE_ALERTS,
        "stockout_gauge": STOCKOUT_GAUGE,
        "latest_stock_position": LATEST_STOCK_POSITION,
        "visible_rows": VISIBLE_ROWS,
        "inventory_turnover": INVENTORY_TURNOVER,
        "partition_presence_check": PARTITION_PRESENCE_CHECK,
        "life_critical_shortages": LIFE_CRITICAL_SHORTAGES,
        "orphan_key_report": ORPHAN_KEY_REPORT,
        "shipment_kpis": SHIPMENT_KPIS,
        "shipment_cards": SHIPMENT_CARDS,
        "delays_by_carrier": DELAYS_BY_CARRIER,
        "sla_by_priority_month": SLA_BY_PRIORITY_MONTH,
        "sla_by_segment": SLA_BY_SEGMENT,
        "delayed_trend": DELAYED_TREND,
        "monthly_trend": MONTHLY_TREND,
        "procurement_kpis": PROCUREMENT_KPIS,
        "order_spend_rollup": ORDER_SPEND_ROLLUP,
        "quarantine_summary": QUARANTINE_SUMMARY,
        "facility_code_collisions": FACILITY_CODE_COLLISIONS,
        "source_freshness": SOURCE_FRESHNESS,
        "feed_presence_check": FEED_PRESENCE_CHECK,
        "stage_suppliers": STAGE_SUPPLIERS,
        "supplier_snapshot": SUPPLIER_SNAPSHOT,
        "dim_supplier": DIM_SUPPLIER,
        "supplier_tier_changes": SUPPLIER_TIER_CHANGES,
        "dim_hospital": DIM_HOSPITAL,
        "dim_product": DIM_PRODUCT,
        "load_fact_inventory": LOAD_FACT_INVENTORY,
        "daily_inventory_summary": DAILY_INVENTORY_SUMMARY,
        "late_rows_lost": LATE_ROWS_LOST,
        "inventory_supplier_as_of": INVENTORY_SUPPLIER_AS_OF,
        "daily_shipment_summary": DAILY_SHIPMENT_SUMMARY,
        "operational_summary": OPERATIONAL_SUMMARY,
        "hospital_health_ranking": HOSPITAL_HEALTH_RANKING,
        "executive_cards": EXECUTIVE_CARDS,
        "procurement_lead_time": PROCUREMENT_LEAD_TIME,
}
