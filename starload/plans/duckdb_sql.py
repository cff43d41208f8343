"""The jobs' results stated a second way, in DuckDB SQL.

Each constant is a standalone query over views named like the input tables
(``arrivals_raw``, ``city_demographics``, ``airport_list``, ``label_texts``)
and returns what the Spark job of the same name returns. The tests run both
and compare; the SQL is written from the job definitions, not from the Spark
code, so the two check each other.
"""

from __future__ import annotations


def _int(col: str, t: str = "integer") -> str:
    return f"try_cast(trunc({col}) as {t})"


def _ts(col: str) -> str:
    return (f"(case when {col} is null or isnan({col}) then null else timestamp '1960-01-01 00:00:00' "
            f"+ to_seconds(try_cast(trunc({col} * 86400) as bigint)) end)")


def _mdy(col: str) -> str:
    return f"(case when regexp_full_match({col}, '[0-9]{{8}}') then try_strptime({col}, '%m%d%Y')::date end)"


def _ymd(col: str) -> str:
    return f"(case when regexp_full_match({col}, '[0-9]{{8}}') then try_strptime({col}, '%Y%m%d')::date end)"


def _int_code(col: str) -> str:
    return f"(case when regexp_full_match({col}, '[+-]?[0-9]+') then try_cast({col} as integer) end)"


def _clean(col: str) -> str:
    return f"trim(replace(trim(trim({col}, ';'), ' '), '''', ''), ' ')"


def _title(col: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({col}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda r: case when regexp_matches(r, '^\\p{{L}}') then upper(r[1]) || lower(r[2:]) else r end), '')")


def _decode(col: str, labels: dict[int, str]) -> str:
    whens = " ".join(f"when {col} = {k} then '{v}'" for k, v in labels.items())
    return f"(case {whens} else 'Not Reported' end)"


MODES = {1: "Air", 2: "Sea", 3: "Land"}
VISAS = {1: "Business", 2: "Pleasure", 3: "Student"}

FACT_COLUMNS = f"""
    {_int('cicid', 'bigint')} as cicid, {_int('i94yr')} as year, {_int('i94mon')} as month,
    {_int('i94cit')} as citizenship, {_int('i94res')} as country, i94port as port,
    {_ts('arrdate')} as arrival_date, {_int('i94mode')} as mode, i94addr as address,
    {_ts('depdate')} as departure_date, {_int('i94bir')} as age, {_int('i94visa')} as visa,
    {_int('count')} as count, occup as occupation, entdepa as arrival_flag, entdepd as departure_flag,
    entdepu as update_flag, {_int('biryear')} as birth_year, {_mdy('dtaddto')} as date_allowed_to,
    gender, insnum as ins_number, airline, {_int('admnum', 'bigint')} as admission_number,
    fltno as flight_number, visatype as visa_type"""

# The fact: eight-character stay dates, then the smallest record id per admission number.
FACT = f"""fact as (
  select {FACT_COLUMNS}
  from arrivals_raw where length(dtaddto) = 8
  qualify row_number() over (partition by {_int('admnum', 'bigint')} order by cicid) = 1
)"""

# Label lines, headers, sections and cleaned, title-cased pairs.
LABELS = f"""split_files as (
  select file_name, string_split(body, chr(10)) as parts from label_texts
), lines as (
  select file_name, i::integer as line_no, regexp_replace(parts[i], '\\r$', '') as line
  from (select file_name, parts, unnest(generate_series(1, len(parts) - 1)) as i from split_files)
), texts as (
  select file_name, line_no, regexp_replace(line, '\\s+', ' ', 'g') as text from lines
), segs as (
  select *, regexp_extract(text, '^[^*]*\\*([^*]*)', 1) as seg from texts
), named as (
  select *, lower(replace(trim(split_part(seg, '-', 1)), ' & ', '&')) as hname,
         case when contains(seg, '-') then trim(substr(seg, strpos(seg, '-') + 1)) else '' end as hdesc,
         contains(text, '/*') and contains(text, '-') as candidate
  from segs
), classified as (
  select file_name, line_no, text,
         case when candidate and hname <> '' then hname end as header_field,
         case when candidate and hname <> '' then hdesc end as description
  from named
), sections as (
  select *, last_value(header_field ignore nulls) over (
      partition by file_name order by line_no rows between unbounded preceding and current row) as field
  from classified
), raw_pairs as (
  select file_name, line_no, field, split_part(text, '=', 1) as lhs, substr(text, strpos(text, '=') + 1) as rhs
  from sections where header_field is null and field is not null and contains(text, '=')
), pairs as (
  select file_name, line_no, field, {_title(_clean('lhs'))} as code, {_title(_clean('rhs'))} as label
  from raw_pairs
)"""


def _last_label(name: str, field: str, code: str) -> str:
    return f"""{name} as (
  select {code} as code, label as name from pairs where field = '{field}' and {code} is not null
  qualify row_number() over (partition by {code} order by file_name desc, line_no desc) = 1
)"""


COUNTRY_NAMES = _last_label("country_names", "i94cit&i94res", _int_code("code"))
MODE_NAMES = _last_label("mode_names", "i94mode", _int_code("code"))
VISA_NAMES = _last_label("visa_names", "i94visa", _int_code("code"))
PORT_NAMES = _last_label("port_names", "i94port", "upper(code)")
STATE_NAMES = _last_label("state_names", "i94addr", "upper(code)")

CAST_INTEGERS_SQL = f"""select {_int('cicid', 'bigint')} as cicid, {_int('i94yr')} as i94yr, {_int('i94mon')} as i94mon,
  {_int('i94cit')} as i94cit, {_int('i94res')} as i94res, {_int('i94mode')} as i94mode, {_int('i94bir')} as i94bir,
  {_int('i94visa')} as i94visa, {_int('biryear')} as biryear, {_int('admnum', 'bigint')} as admnum
from arrivals_raw"""

EPOCH_DAYS_TO_TIMESTAMP_SQL = f"""select {_int('cicid', 'bigint')} as cicid, {_ts('arrdate')} as arrival_date,
  {_ts('depdate')} as departure_date from arrivals_raw"""

PARSE_DATE_LENIENT_SQL = f"""select {_int('cicid', 'bigint')} as cicid, dtaddto, {_mdy('dtaddto')} as allowed_to
from arrivals_raw"""

FILTER_LENGTH_SQL = f"""select {_int('cicid', 'bigint')} as cicid, {_int('admnum', 'bigint')} as admnum, dtaddto
from arrivals_raw where length(dtaddto) = 8"""

DEDUP_BY_KEY_SQL = f"""select min({_int('cicid', 'bigint')}) as cicid, {_int('admnum', 'bigint')} as admnum
from arrivals_raw group by 2"""

DECODE_MODE_SQL = f"""select {_int('cicid', 'bigint')} as cicid, i94mode, {_decode('i94mode', MODES)} as mode_text
from arrivals_raw"""

DECODE_VISA_SQL = f"""select {_int('cicid', 'bigint')} as cicid, i94visa, {_decode('i94visa', VISAS)} as visa_text
from arrivals_raw"""

DECODED_ARRIVALS_VIEW_SQL = f"""select {_int('cicid', 'bigint')} as cicid, {_int('i94yr')} as i94yr,
  {_int('i94mon')} as i94mon, {_int('i94cit')} as i94cit, {_int('i94res')} as i94res, i94port,
  {_ts('arrdate')} as arrival_date, {_int('i94mode')} as mode, {_decode('i94mode', MODES)} as mode_text,
  i94addr, {_ts('depdate')} as departure_date, {_int('i94bir')} as i94bir, {_int('i94visa')} as visa,
  {_decode('i94visa', VISAS)} as visa_text, matflag, {_int('biryear')} as biryear, gender, airline,
  {_int('admnum', 'bigint')} as admnum, fltno, visatype
from arrivals_raw"""

FIRST_ROWS_SQL = f"""with {FACT}
select cicid, admission_number from fact order by cicid limit 10"""

FACT_SQL = f"""with {FACT}
select * from fact"""

FACT_TWICE_SQL = f"""with {FACT}
select * from fact union all select * from fact"""

RECORDS = f"""records as (
  select {_int('cicid', 'bigint')} as cicid, first({_int('admnum', 'bigint')}) as admnum,
         first(dtaddto) as dtaddto, count(*) as copies
  from arrivals_raw group by 1
)"""

QUARANTINE_SQL = f"""with {FACT}, {RECORDS}
select cicid, admnum, dtaddto,
  case when dtaddto is null or length(dtaddto) <> 8 then 'bad_stay_date' else 'duplicate_admission' end as reason
from records where cicid not in (select cicid from fact)"""

LOAD_RECONCILIATION_SQL = f"""with {FACT}, {RECORDS}, rejected as (
  select case when dtaddto is null or length(dtaddto) <> 8 then 'bad_stay_date' else 'duplicate_admission' end as reason
  from records where cicid not in (select cicid from fact)
)
select (select count(*) from arrivals_raw)::bigint as raw_rows,
  (select count(*) from records)::bigint as distinct_records,
  ((select count(*) from arrivals_raw) - (select count(*) from records))::bigint as repeated_rows,
  (select count(*) from rejected where reason = 'bad_stay_date')::bigint as bad_stay_date,
  (select count(*) from rejected where reason = 'duplicate_admission')::bigint as duplicate_admission,
  (select count(*) from fact)::bigint as fact_rows,
  (select count(*) from fact where date_allowed_to is null)::bigint as unparsed_stay_dates"""

DUPLICATE_ADMISSIONS_SQL = f"""select {_int('admnum', 'bigint')} as admission_number,
  count(distinct {_int('cicid', 'bigint')})::bigint as records,
  min({_int('cicid', 'bigint')}) as first_cicid, max({_int('cicid', 'bigint')}) as last_cicid,
  max({_ymd('dtadfile')}) as last_filed
from arrivals_raw group by 1 having count(distinct cicid) >= 2"""

COLLAPSE_WHITESPACE_SQL = f"""with {LABELS}
select file_name, line_no, text from texts"""

LABEL_SECTIONS_SQL = f"""with {LABELS}
select file_name, line_no, field from sections"""

LABEL_DICTIONARY_SQL = f"""with {LABELS}
select file_name, line_no, header_field as field, description from classified where header_field is not null"""

LABEL_PAIRS_SQL = f"""with {LABELS}
select file_name, line_no, field, code, label from pairs"""

CLEAN_TOKEN_SQL = f"""with {LABELS}
select file_name, line_no, {_clean('lhs')} as code, {_clean('rhs')} as label from raw_pairs"""

TITLE_CASE_SQL = f"""select ident, {_title('name')} as titled from airport_list"""

UPPER_CODES_SQL = f"""with {LABELS}
select file_name, line_no, field, upper(code) as code from pairs where field in ('i94port', 'i94addr')"""

SPLIT_CITY_STATE_SQL = f"""with {LABELS}
select file_name, line_no, label as port_name, regexp_replace(label, ',[^,]*$', '') as port_city,
  case when contains(label, ',') then regexp_extract(label, ',([^,]*)$', 1) end as port_state
from pairs where field = 'i94port'"""

LOOKUP_COUNTRIES_SQL = f"""with {LABELS}
select {_int_code('code')} as country_code, label as country_name from pairs where field = 'i94cit&i94res'"""

LOOKUP_PORTS_SQL = f"""with {LABELS}
select file_name, line_no, upper(code) as port_code, label as port_name,
  regexp_replace(label, ',[^,]*$', '') as port_city,
  case when contains(label, ',') then trim(upper(regexp_extract(label, ',([^,]*)$', 1))) end as port_state
from pairs where field = 'i94port'"""

LOOKUP_MODES_SQL = f"""with {LABELS}
select {_int_code('code')} as trans_code, label as trans_name from pairs where field = 'i94mode'"""

LOOKUP_STATES_SQL = f"""with {LABELS}
select upper(code) as state_code, label as state_name from pairs where field = 'i94addr'"""

LOOKUP_VISAS_SQL = f"""with {LABELS}
select {_int_code('code')} as reason_code, label as reason_travel from pairs where field = 'i94visa'"""

EXTRACT_CODE_LISTS_SQL = f"""with {LABELS}
select 'countries' as lookup, {_int_code('code')}::varchar as code, label as name,
  null::varchar as port_city, null::varchar as port_state from pairs where field = 'i94cit&i94res'
union all
select 'ports', upper(code), label, regexp_replace(label, ',[^,]*$', ''),
  case when contains(label, ',') then trim(upper(regexp_extract(label, ',([^,]*)$', 1))) end
from pairs where field = 'i94port'
union all
select 'modes', {_int_code('code')}::varchar, label, null, null from pairs where field = 'i94mode'
union all
select 'states', upper(code), label, null, null from pairs where field = 'i94addr'
union all
select 'visas', {_int_code('code')}::varchar, label, null, null from pairs where field = 'i94visa'"""

LOAD_LOOKUPS_SQL = f"""with {LABELS}
select 'countries' as table_name, {_int_code('code')}::varchar as code, label from pairs where field = 'i94cit&i94res'
union all select 'visa_codes', {_int_code('code')}::varchar, label from pairs where field = 'i94visa'
union all select 'travel_mode', {_int_code('code')}::varchar, label from pairs where field = 'i94mode'
union all select 'ports', upper(code), label from pairs where field = 'i94port'
union all select 'states', upper(code), label from pairs where field = 'i94addr'"""

DISTINCT_DIMENSION_SQL = """select distinct state_code, state, city as name from city_demographics"""

SURROGATE_KEY_SQL = """select ident, (rank() over (order by ident) - 1)::bigint as airport_id from airport_list"""

LOAD_CITIES_SQL = """select (row_number() over (order by state_code nulls first, state nulls first,
    name nulls first) - 1)::integer as city_id, name, state, state_code
from (select distinct state_code, state, city as name from city_demographics)"""

CITY_FIGURES = """city_figures as (
  select city, state_code, max(total_population) as total_population, max(foreign_born) as foreign_born
  from city_demographics group by city, state_code
)"""

DEMOGRAPHICS_BY_STATE_SQL = f"""with {CITY_FIGURES}
select state_code, count(*)::bigint as cities, sum(total_population)::bigint as population,
  sum(foreign_born)::bigint as foreign_born,
  (sum(foreign_born) / nullif(sum(case when foreign_born is not null then total_population end), 0))::double
    as foreign_born_share
from city_figures group by state_code"""

AIRPORTS_BY_STATE_SQL = """select regexp_extract(iso_region, '^[^-]*-(.*)$', 1) as state_code, type,
  count(*)::bigint as airports
from airport_list where iso_country = 'US' group by 1, 2"""

_NORM = "lower(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

MATCH_AIRPORTS_TO_CITIES_SQL = f"""with towns as (
  select ident, regexp_extract(iso_region, '^[^-]*-(.*)$', 1) as state_code, {_NORM.format(c='municipality')} as town
  from airport_list where iso_country = 'US' and municipality is not null
), cities as (
  select state_code, {_NORM.format(c='city')} as town,
         min(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) as city
  from city_demographics group by 1, 2
)
select ident, city, state_code from towns join cities using (state_code, town)"""

COUNT_ROWS_SQL = """select 'arrivals_raw' as table_name, count(*)::bigint as rows from arrivals_raw
union all select 'city_demographics', count(*) from city_demographics
union all select 'airport_list', count(*) from airport_list
union all select 'label_texts', count(*) from label_texts"""

COUNT_DISTINCT_SQL = """select 'arrivals_raw' as table_name, 'cicid' as column_name,
  count(distinct cicid)::bigint as distinct_values from arrivals_raw
union all select 'arrivals_raw', 'admnum', count(distinct admnum) from arrivals_raw
union all select 'arrivals_raw', 'i94port', count(distinct i94port) from arrivals_raw
union all select 'arrivals_raw', 'insnum', count(distinct insnum) from arrivals_raw
union all select 'city_demographics', 'city', count(distinct city) from city_demographics
union all select 'airport_list', 'ident', count(distinct ident) from airport_list"""

CHECK_UNIQUE_SQL = """select *, observed = expected as passed from (
  select 'arrivals_raw' as table_name, 'cicid' as column_name, count(distinct cicid)::bigint as observed,
         count(*)::bigint as expected from arrivals_raw
  union all select 'arrivals_raw', 'admnum', count(distinct admnum), count(*) from arrivals_raw
  union all select 'city_demographics', 'city', count(distinct city), count(*) from city_demographics
  union all select 'airport_list', 'ident', count(distinct ident), count(*) from airport_list
  union all select 'label_texts', 'file_name', count(distinct file_name), count(*) from label_texts)"""

CHECK_NON_EMPTY_SQL = """select *, 1::bigint as expected, observed >= 1 as passed from (
  select 'arrivals_raw' as table_name, count(*)::bigint as observed from arrivals_raw
  union all select 'city_demographics', count(*) from city_demographics
  union all select 'airport_list', count(*) from airport_list
  union all select 'label_texts', count(*) from label_texts
  union all select 'arrivals_1900', count(*) from arrivals_raw where i94yr = 1900)"""

CHECK_CONSTRAINTS_SQL = f"""with {FACT}, c as (
  select 'not_null' as constraint_name, 'cicid' as column_name, count(*) filter (where cicid is null) as v from fact
  union all select 'not_null', 'admission_number', count(*) filter (where admission_number is null) from fact
  union all select 'primary_key', 'cicid', count(*) - count(distinct cicid) from fact
  union all select 'unique', 'admission_number', count(*) - count(distinct admission_number) from fact
)
select 'immigrations' as table_name, constraint_name, column_name, v::bigint as violations, v = 0 as passed from c"""

VISA_PROFILE_SQL = f"""with {FACT}, {LABELS}, {COUNTRY_NAMES}
select visa_type, gender, port, coalesce(n.name, 'Unknown') as nationality, month, sum(count)::bigint as arrivals
from fact f left join country_names n on f.citizenship = n.code
group by visa_type, gender, port, coalesce(n.name, 'Unknown'), month"""

PROFILE_SUBTOTALS_SQL = f"""with {FACT}, {LABELS}, {COUNTRY_NAMES}, labelled as (
  select visa_type, gender, port, coalesce(n.name, 'Unknown') as nationality, month, count
  from fact f left join country_names n on f.citizenship = n.code
), grouped as (
  select visa_type, gender, port, nationality, month, sum(count)::bigint as arrivals,
         grouping(visa_type, gender, port, nationality, month) as gid
  from labelled
  group by grouping sets ((), (visa_type), (visa_type, gender), (visa_type, port),
                          (visa_type, nationality), (visa_type, month))
)
select case gid when 31 then 'total' when 15 then 'visa_type' when 7 then 'visa_type,gender'
                when 11 then 'visa_type,port' when 13 then 'visa_type,nationality'
                when 14 then 'visa_type,month' end as level,
  visa_type, gender, port, nationality, month, arrivals
from grouped"""

ARRIVALS_BY_AGE_GROUP_SQL = f"""with {FACT}
select visa, mode,
  case when age is null or age < 0 then 'unknown' when age <= 17 then '0-17' when age <= 34 then '18-34'
       when age <= 54 then '35-54' else '55+' end as age_group,
  sum(count)::bigint as arrivals
from fact group by 1, 2, 3"""

TOP_COUNTRIES_SQL = f"""with {FACT}, {LABELS}, {COUNTRY_NAMES}, totals as (
  select country, sum(count)::bigint as arrivals from fact where country is not null group by country
)
select (row_number() over (order by arrivals desc, country))::integer as rank, country as country_code,
  n.name as country_name, arrivals
from totals left join country_names n on totals.country = n.code
order by rank limit 20"""

TOP_PORTS_PER_COUNTRY_SQL = f"""with {FACT}, totals as (
  select country, port, sum(count)::bigint as arrivals from fact
  where country is not null and port is not null group by 1, 2
)
select country, rank, port, arrivals from (
  select *, (row_number() over (partition by country order by arrivals desc, port))::integer as rank from totals)
where rank <= 3"""

STATE_FALLBACK_SQL = f"""with {FACT}, {LABELS}, {STATE_NAMES}
select admission_number, address,
  case when address in (select code from state_names) then address else '99' end as state_code
from fact"""

ARRIVALS_BY_STATE_SQL = f"""with {FACT}, {LABELS}, {STATE_NAMES}, {CITY_FIGURES}, fallback as (
  select case when address in (select code from state_names) then address else '99' end as state_code, count
  from fact
), per_state as (
  select state_code, sum(count)::bigint as arrivals from fallback group by 1
), cities as (
  select state_code, count(*)::bigint as cities, sum(total_population)::bigint as city_population
  from city_figures group by 1
)
select s.code as state_code, s.name as state_name, coalesce(p.arrivals, 0)::bigint as arrivals,
  coalesce(c.cities, 0)::bigint as cities, c.city_population
from state_names s left join per_state p on p.state_code = s.code left join cities c on c.state_code = s.code"""

MONTHLY_ARRIVALS_TREND_SQL = f"""with {FACT}, monthly as (
  select year, month, visa, sum(count)::bigint as arrivals, year * 12 + month - 1 as idx from fact group by 1, 2, 3
)
select m.year, m.month, m.visa, m.arrivals, p.arrivals as previous_arrivals,
  (100.0 * (m.arrivals - p.arrivals) / p.arrivals)::double as change_pct
from monthly m left join monthly p on p.idx = m.idx - 1 and p.visa is not distinct from m.visa"""

STAY_LENGTH_BY_VISA_SQL = f"""with {FACT}, stays as (
  select visa, date_diff('day', arrival_date::date, departure_date::date) as stay from fact
  where arrival_date is not null and departure_date is not null
)
select visa, count(*) filter (where stay >= 0)::bigint as stays,
  avg(stay) filter (where stay >= 0)::double as mean_days, max(stay) filter (where stay >= 0)::integer as max_days,
  count(*) filter (where stay < 0)::bigint as negative_stays
from stays group by visa"""

OVERSTAY_CANDIDATES_SQL = f"""with {FACT}
select admission_number, date_allowed_to, departure_date,
  date_diff('day', date_allowed_to, coalesce(departure_date::date, date '2017-03-01'))::integer as days_over
from fact
where date_allowed_to is not null and date_allowed_to < date '2017-03-01'
  and (departure_date is null or departure_date::date > date_allowed_to)"""

STAR_JOIN_SQL = f"""with {FACT}, {LABELS}, {COUNTRY_NAMES}, {MODE_NAMES}, {VISA_NAMES}, {PORT_NAMES}
select f.admission_number, c1.name as citizenship_name, c2.name as residence_name, m.name as mode_name,
  v.name as visa_name, p.name as port_name
from fact f
left join country_names c1 on c1.code = f.citizenship
left join country_names c2 on c2.code = f.country
left join mode_names m on m.code = f.mode
left join visa_names v on v.code = f.visa
left join port_names p on p.code = f.port"""


def _coverage(column: str, lookup: str, names: str) -> str:
    return f"""select '{column}' as column_name, '{lookup}' as lookup,
  count(*) filter (where {column} is null)::bigint as null_rows,
  count(*) filter (where {column} is not null and {column} not in (select code from {names}))::bigint
    as unmatched_rows,
  count(distinct {column}) filter (where {column} not in (select code from {names}))::bigint as unmatched_codes
from fact"""


CODE_COVERAGE_REPORT_SQL = f"""with {FACT}, {LABELS}, {COUNTRY_NAMES}, {MODE_NAMES}, {VISA_NAMES}, {PORT_NAMES},
{STATE_NAMES}
{_coverage('citizenship', 'countries', 'country_names')}
union all {_coverage('country', 'countries', 'country_names')}
union all {_coverage('port', 'ports', 'port_names')}
union all {_coverage('address', 'states', 'state_names')}
union all {_coverage('mode', 'modes', 'mode_names')}
union all {_coverage('visa', 'visas', 'visa_names')}"""

DEPARTURE_MATCH_RATE_SQL = f"""with records as (
  select {_int('cicid', 'bigint')} as cicid, first(i94port) as port, first({_int('i94mon')}) as month,
         first(matflag) as matflag
  from arrivals_raw group by 1
)
select port, month, count(*)::bigint as records, count(*) filter (where matflag = 'M')::bigint as matched,
  (count(*) filter (where matflag = 'M') / count(*))::double as match_rate
from records group by port, month"""

FILL_VISA_CATEGORY_SQL = f"""with {FACT}, usual as (
  select visa_type, visa from (
    select visa_type, visa, count(*) as n from fact where visa is not null and visa_type is not null group by 1, 2)
  qualify row_number() over (partition by visa_type order by n desc, visa) = 1
)
select f.admission_number, f.visa_type, u.visa from fact f left join usual u on u.visa_type = f.visa_type
where f.visa is null"""

APPROX_TOP_PORTS_SQL = f"""with {FACT}, per_port as (
  select port, count(*) as n from fact where port is not null group by port
)
select port, n::double as approx_arrivals from per_port where n >= 0.01 * (select sum(n) from per_port)"""

PORT_DAY_COUNTS_SQL = """select i94port as port, (date '1960-01-01' + floor(arrdate)::integer) as arrival_day,
  count(distinct cicid)::bigint as records
from arrivals_raw where arrdate is not null and not isnan(arrdate) group by 1, 2"""

# Exact figures that the approximate jobs estimate; the tests check the tolerance.
EXACT_DISTINCT_ADMISSIONS_SQL = f"""select i94port as port, {_int('i94mon')} as month,
  count(distinct admnum)::double as exact_admissions
from arrivals_raw where admnum is not null group by 1, 2"""

EXACT_AGES_SQL = f"""with {FACT}
select visa, age from fact where age is not null and age >= 0"""

ARRIVALS_BY_PORT_STATE_SQL = f"""with {FACT}, {LABELS}, {PORT_NAMES}, ports as (
  select code as port,
         case when contains(name, ',') then trim(upper(regexp_extract(name, ',([^,]*)$', 1))) end as port_state
  from port_names
)
select p.port_state, sum(f.count)::bigint as arrivals,
  coalesce(sum(f.count) filter (where f.address = p.port_state), 0)::bigint as same_state_arrivals,
  (coalesce(sum(f.count) filter (where f.address = p.port_state), 0) / sum(f.count))::double as same_state_share
from fact f left join ports p on p.port = f.port
group by p.port_state"""

VISA_TYPE_MIX_SQL = f"""with {FACT}, {LABELS}, {COUNTRY_NAMES}, by_type as (
  select coalesce(n.name, 'Unknown') as nationality, visa_type, sum(count)::bigint as arrivals
  from fact f left join country_names n on f.citizenship = n.code group by 1, 2
)
select nationality, visa_type, arrivals,
  (arrivals / sum(arrivals) over (partition by nationality))::double as share
from by_type"""

SCAN_PARQUET_SQL = """select * from arrivals_raw"""

DROP_COLUMNS_SQL = """select * exclude (dtadfile, visapost, matflag) from arrivals_raw"""

RENAME_POSITIONAL_SQL = """select cicid, i94yr as year, i94mon as month, i94cit as citizenship, i94res as country,
  i94port as port, arrdate as arrival_date, i94mode as mode, i94addr as address, depdate as departure_date,
  i94bir as age, i94visa as visa, count, occup as occupation, entdepa as arrival_flag,
  entdepd as departure_flag, entdepu as update_flag, biryear as birth_year, dtaddto as date_allowed_to,
  gender, insnum as ins_number, airline, admnum as admission_number, fltno as flight_number,
  visatype as visa_type
from arrivals_raw"""

DEMOGRAPHICS_FILE_SQL = """select city, state, median_age, male_population, female_population, total_population,
  number_of_veterans, foreign_born, average_household_size, state_code, race, count from city_demographics"""

AIRPORT_FILE_SQL = """select * from airport_list"""

AIRPORT_CODES_SQL = """select * rename (ident as id_airport) from airport_list"""

RESET_CITIES_SQL = """select 'cities' as table_name, count(*) as rows_before, 0 as rows_after
from (select distinct state_code, state, city from city_demographics)"""

SCAN_LOOKUP_CSV_SQL = f"""with {LABELS}
select 'countries' as lookup, {_int_code('code')} as code, label as name from pairs where field = 'i94cit&i94res'
union all select 'visas', {_int_code('code')}, label from pairs where field = 'i94visa'
union all select 'modes', {_int_code('code')}, label from pairs where field = 'i94mode'"""

DEMOGRAPHICS_TABLE_SQL = """select city, median_age, male_population, female_population, total_population,
  number_of_veterans, foreign_born, average_household_size, race, count, state, state_code from city_demographics"""

OVERSTAY_RATE_BY_VISA_TYPE_SQL = f"""with {FACT}, due as (
  select visa_type, departure_date is null or departure_date::date > date_allowed_to as over
  from fact where date_allowed_to is not null and date_allowed_to < date '2017-03-01'
)
select visa_type, count(*)::bigint as due, count(*) filter (where over)::bigint as overstayed,
  (count(*) filter (where over) / count(*))::double as overstay_share
from due group by visa_type"""

# Records that change what is on file for their admission, in filing order.
ADMISSION_HISTORY_SQL = f"""with daily as (
  select {_int('admnum', 'bigint')} as admission_number, {_ymd('dtadfile')} as valid_from,
         date '1960-01-01' + {_int('depdate')} as departure_date, dtaddto as admitted_until
  from (select distinct * from arrivals_raw)
  qualify row_number() over (partition by admission_number, valid_from order by cicid desc) = 1
), compared as (
  select *, lag(departure_date) over w as old_departure, lag(admitted_until) over w as old_until, row_number() over w as n
  from daily window w as (partition by admission_number order by valid_from nulls first)
)
select admission_number, valid_from, lead(valid_from) over w as valid_to, departure_date, admitted_until,
       row_number() over w = count(*) over (partition by admission_number) as is_current
from compared
where n = 1 or departure_date is distinct from old_departure or admitted_until is distinct from old_until
window w as (partition by admission_number order by valid_from nulls first)"""

DAILY_DELIVERY_CHECKS_SQL = f"""with records as (
  select distinct cicid, admnum, {_ymd('dtadfile')} as day from arrivals_raw
), days as (
  select unnest(generate_series(min(day), max(day), interval 1 day))::date as day from records
), counts as (
  select d.day, count(r.cicid) as records, count(distinct r.admnum) as admissions
  from days d left join records r on r.day = d.day group by d.day
)
select day as filing_day, 'non_empty' as check_name, records as observed, 1 as expected, records >= 1 as passed from counts
union all select day, 'unique', admissions, records, admissions = records from counts
union all select null, 'dated', count(day), count(*), count(day) = count(*) from records"""

# Every day compared with every stay.
VISITORS_PRESENT_BY_DAY_SQL = f"""with {FACT}, {LABELS}, {STATE_NAMES}, stays as (
  select arrival_date::date as first, departure_date::date as gone, count,
         coalesce((select min(code) from state_names s where s.code = address), '99') as state_code from fact
), days as (
  select unnest(generate_series((select min(first) from stays), date '2017-03-01', interval 1 day))::date as day
)
select day, state_code, sum(count)::bigint as present, coalesce(sum(count) filter (gone is null), 0)::bigint as no_departure
from days join stays on day between first and coalesce(gone, date '2017-03-01')
group by day, state_code"""

MATCH_PORTS_TO_CITIES_SQL = f"""with {LABELS}, ports as (
  select upper(code) as port_code, regexp_replace(label, ',[^,]*$', '') as port_city,
         case when contains(label, ',') then trim(upper(regexp_extract(label, ',([^,]*)$', 1))) end as port_state
  from pairs where field = 'i94port'
  qualify row_number() over (partition by upper(code) order by file_name desc, line_no desc) = 1
), cities as (
  select trim(city) as city, state_code, max(total_population)::bigint as population from city_demographics group by all
), near as (
  select port_code, city, population,
         lower(strip_accents(regexp_replace(trim(port_city), '\\s+', ' ', 'g'))) as a,
         lower(strip_accents(regexp_replace(city, '\\s+', ' ', 'g'))) as b, levenshtein(a, b) as edits
  from ports join cities on state_code = port_state
  where 5 * levenshtein(a, b) <= greatest(length(a), length(b))
  qualify row_number() over (partition by port_code order by edits, city) = 1
)
select port_code, port_city, port_state, city, edits, population from ports left join near using (port_code)"""

# Every airport compared with all others in a belt of nearby latitudes.
AIRPORTS_NEARBY_SQL = """with places as (
  select ident, type, try_cast(trim(split_part(coordinates, ',', 1)) as double) as x,
         try_cast(trim(split_part(coordinates, ',', 2)) as double) as y
  from airport_list where len(string_split(coordinates, ',')) = 2
), valid as (
  select * from places where x between -180 and 180 and y between -90 and 90
), pairs as (
  select a.ident, b.ident as nearby, b.type as nearby_type,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.y - a.y) / 2), 2)
           + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2)))) as distance_km
  from valid a join valid b on b.y between a.y - 1 and a.y + 1 and a.ident <> b.ident
)
select * from pairs where distance_km <= 100"""

PROFILES = f"""profiles as (
  select f.*, coalesce(n.name, 'Unknown') as nationality from fact f left join country_names n on f.citizenship = n.code
)"""


def _release_level(level: int, before: str, shown: str) -> str:
    return (f"left{level} as (select *, count(*) over (partition by {shown}) as n{level} "
            f"from {before})")


# Each level counts the rows that the level before it left over.
RELEASE_ANONYMOUS_ARRIVALS_SQL = f"""with {FACT}, {LABELS}, {COUNTRY_NAMES}, {PROFILES},
{_release_level(1, "profiles", "visa_type, gender, port, nationality, month")},
{_release_level(2, "left1 where n1 < 10", "visa_type, gender, nationality, month")},
{_release_level(3, "left2 where n2 < 10", "visa_type, gender, nationality")},
{_release_level(4, "left3 where n3 < 10", "visa_type, gender")},
{_release_level(5, "left4 where n4 < 10", "visa_type")},
released as (
  select 1 as level, visa_type, gender, port, nationality, month, mode, departure_date, arrival_date from left1 where n1 >= 10
  union all select 2, visa_type, gender, null, nationality, month, mode, departure_date, arrival_date from left2 where n2 >= 10
  union all select 3, visa_type, gender, null, nationality, null, mode, departure_date, arrival_date from left3 where n3 >= 10
  union all select 4, visa_type, gender, null, null, null, mode, departure_date, arrival_date from left4 where n4 >= 10
  union all select 5, visa_type, null, null, null, null, mode, departure_date, arrival_date from left5 where n5 >= 10
)
select * exclude (departure_date, arrival_date), (departure_date::date - arrival_date::date)::integer as stay_days from released"""

# A profile is compared with every frequent one that fixes more values.
TYPICAL_VISA_PROFILES_SQL = f"""with {FACT}, {LABELS}, {COUNTRY_NAMES}, {PROFILES}, valued as (
  select visa_type, gender, port, nullif(nationality, 'Unknown') as nationality, month, count
  from profiles where visa_type is not null
), sums as (
  select visa_type, gender, port, nationality, month, sum(count)::bigint as arrivals,
         grouping(gender) as g, grouping(port) as p, grouping(nationality) as c, grouping(month) as m
  from valued group by visa_type, cube (gender, port, nationality, month)
  having (g = 1 or gender is not null) and (p = 1 or port is not null)
     and (c = 1 or nationality is not null) and (m = 1 or month is not null)
), shares as (
  select s.*, s.arrivals / t.total as share
  from sums s join (select visa_type, sum(count) as total from valued group by visa_type) t using (visa_type)
  where 100 * s.arrivals >= t.total and g + p + c + m < 4
)
select visa_type, gender, port, nationality, month, arrivals, share,
       share / ((select sum(count) from valued v where (a.g = 1 or v.gender = a.gender) and (a.p = 1 or v.port = a.port)
                   and (a.c = 1 or v.nationality = a.nationality) and (a.m = 1 or v.month = a.month))
                / (select sum(count) from valued)) as lift
from shares a where not exists (
  select 1 from shares b where b.visa_type = a.visa_type and b.g + b.p + b.c + b.m < a.g + a.p + a.c + a.m
    and (a.g = 1 or b.gender = a.gender) and (a.p = 1 or b.port = a.port)
    and (a.c = 1 or b.nationality = a.nationality) and (a.m = 1 or b.month = a.month))"""

# The share filed late is counted anew for every number of days.
NOWCAST_ARRIVALS_SQL = f"""with {FACT}, filings as (
  select distinct {_int('cicid', 'bigint')} as cicid, {_ymd('dtadfile')} as filing_day from arrivals_raw
), timed as (
  select port, year, month, count, date '2016-12-31' - arrival_date::date as age,
         greatest(filing_day - arrival_date::date, 0) as delay
  from fact join filings using (cicid)
  where arrival_date::date <= date '2016-12-31' and filing_day <= date '2016-12-31'
), late as (
  select j, sum(count) filter (delay = j) / sum(count) filter (delay <= j) as share
  from (select distinct delay as j from timed where delay >= 1) join timed on age >= j group by j
), complete as (
  select age, coalesce(product(1 - share), 1) as complete
  from (select distinct age from timed) left join late on j > age group by age
)
select port, year, month, sum(count)::bigint as filed,
       case when min(complete) > 0 then sum(count / nullif(complete, 0)) end as expected
from timed join complete using (age) group by port, year, month"""

# Every port with every day of the calendar.
UNUSUAL_PORT_DAYS_SQL = f"""with {FACT}, daily as (
  select port, arrival_date::date as day, sum(count)::bigint as n from fact
  where port is not null and arrival_date is not null group by all
), days as (
  select unnest(generate_series((select min(day) from daily), (select max(day) from daily), interval 1 day))::date as day
), filled as (
  select p.port, d.day, coalesce(n, 0)::bigint as arrivals
  from (select distinct port from daily) p cross join days d left join daily using (port, day)
), compared as (
  select port, day, arrivals, avg(arrivals) over w as expected, count(*) over w as n_before
  from filled window w as (partition by port order by day rows between 28 preceding and 1 preceding)
)
select port, day, arrivals, expected, (arrivals - expected) / sqrt(greatest(expected, 1)) as score
from compared where n_before = 28 and abs((arrivals - expected) / sqrt(greatest(expected, 1))) >= 4"""
