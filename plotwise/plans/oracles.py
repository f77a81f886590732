"""Plain-SQL statements of what some jobs return, over the tables as views.

Each statement is DuckDB SQL over the workload's tables registered as views
under their own names.  They state the result by brute force where the jobs
use an index: point-in-polygon tests run over every edge of every polygon,
and distances over every (home, target) pair.  Tests compare the jobs with
them.
"""

from __future__ import annotations

from plotwise.functions.projection import HOME_PLANE

_N, _AF, _RHO0 = HOME_PLANE.constants
_E = HOME_PLANE.e


def _proj(lon: str, lat: str) -> tuple[str, str]:
    """SQL expressions projecting lon/lat (degrees) to the homes' plane."""
    phi = f"radians({lat})"
    t = (f"(tan(pi() / 4 - {phi} / 2) / pow((1 - {_E!r} * sin({phi})) / (1 + {_E!r} * sin({phi})), {_E / 2!r}))")
    rho = f"({_AF!r} * pow({t}, {_N!r}))"
    theta = f"({_N!r} * radians({lon} - ({HOME_PLANE.lon_0!r})))"
    x = f"({HOME_PLANE.false_easting!r} + {rho} * sin({theta}))"
    y = f"({HOME_PLANE.false_northing + _RHO0!r} - {rho} * cos({theta}))"
    return x, y


_PX, _PY = _proj("v.x", "v.y")

#: Latest version of every home.
CURRENT_HOMES = """
current_homes AS (
  SELECT * FROM homes
  QUALIFY row_number() OVER (PARTITION BY musa_id ORDER BY last_update DESC) = 1
)"""

#: Projected polygon edges of a layer: (key, part, a and b coordinates).
def _edges_cte(name: str, table: str, key: str, where: str = "TRUE") -> str:
    return f"""
{name}_parts AS (
  SELECT {key} AS zkey, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pi FROM {table} WHERE {where}
),
{name}_rings AS (SELECT zkey, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM {name}_parts),
{name}_verts AS (SELECT zkey, pi, ri, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi FROM {name}_rings),
{name}_pv AS (SELECT zkey, pi, ri, vi, {_PX} AS x, {_PY} AS y FROM {name}_verts),
{name}_edges AS (
  SELECT * FROM (
    SELECT zkey, pi, ri, x AS ax, y AS ay,
           lead(x) OVER (PARTITION BY zkey, pi, ri ORDER BY vi) AS bx,
           lead(y) OVER (PARTITION BY zkey, pi, ri ORDER BY vi) AS by
    FROM {name}_pv) WHERE bx IS NOT NULL
)"""


def _pip_cte(name: str, points: str) -> str:
    """Per (point, zone): within / intersects flags by brute force over all edges."""
    return f"""
{name}_part_tests AS (
  SELECT p.pid, e.zkey, e.pi,
         sum(CASE WHEN ((e.ay > p.py) <> (e.by > p.py))
                   AND ((e.bx - e.ax) * (p.py - e.ay) - (e.by - e.ay) * (p.px - e.ax)) * sign(e.by - e.ay) > 0
                  THEN 1 ELSE 0 END) % 2 = 1 AS odd,
         bool_or((e.bx - e.ax) * (p.py - e.ay) - (e.by - e.ay) * (p.px - e.ax) = 0
                 AND p.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                 AND p.py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)) AS onb
  FROM {points} p, {name}_edges e
  GROUP BY p.pid, e.zkey, e.pi
),
{name}_pip AS (
  SELECT pid, zkey, bool_or(odd AND NOT onb) AS within, bool_or(odd OR onb) AS intersects
  FROM {name}_part_tests GROUP BY pid, zkey
)"""


_POINTS = """
home_points AS (
  SELECT musa_id AS pid, geometry.x AS px, geometry.y AS py FROM current_homes WHERE geometry IS NOT NULL
)"""

CLEAN_HOMES = f"""
WITH {CURRENT_HOMES}
SELECT musa_id, price, to_predict, nullif(built_year, 0) AS built_year, section_num, quality_code,
       nullif(total_finished_sf, 0) AS total_finished_sf, nullif(mainfloor_sf, 0) AS mainfloor_sf,
       nullif(ac, 0) AS ac, nullif(heating, 0) AS heating, nbr_full_baths, nbr_three_qtr_baths, nbr_half_baths,
       nbr_rooms_nobath, sale_year, ext_wall_sec, int_wall, roof_cover, stories, unit_count, nbhd_code, address,
       last_update, geometry.x AS x, geometry.y AS y
FROM current_homes WHERE geometry.x IS NOT NULL AND geometry.y IS NOT NULL
"""

SENTINEL_TO_NULL = f"""
WITH {CURRENT_HOMES}
SELECT musa_id, nullif(ac, 0) AS ac, nullif(heating, 0) AS heating FROM current_homes
"""

DERIVE_HOME_ATTRIBUTES = f"""
WITH {CURRENT_HOMES}
SELECT musa_id, CAST(2021 - nullif(built_year, 0) AS INTEGER) AS age,
       CAST(nbr_full_baths + nbr_three_qtr_baths + nbr_half_baths AS INTEGER) AS total_bath
FROM current_homes
"""

COMPLETE_CASES = f"""
WITH {CURRENT_HOMES}
SELECT musa_id, price, ac, heating, address FROM current_homes
WHERE COLUMNS(*) IS NOT NULL
"""

EXCLUDE_ROWS = f"""
WITH {CURRENT_HOMES}
SELECT musa_id, price FROM current_homes
WHERE musa_id NOT IN (
  SELECT musa_id FROM current_homes
  WHERE to_predict = 0 AND price = (SELECT max(price) FROM current_homes WHERE to_predict = 0 AND price IS NOT NULL))
"""

QUANTILE_CLASSES = f"""
WITH {CURRENT_HOMES}
SELECT musa_id, price,
       CASE WHEN price IS NULL THEN NULL
            ELSE CAST(ntile(5) OVER (PARTITION BY price IS NULL ORDER BY price, musa_id) AS INTEGER) END AS price_class
FROM current_homes
"""

QUANTILE_BREAKS = f"""
WITH {CURRENT_HOMES},
v AS (SELECT round_even(price, 0) AS p FROM current_homes WHERE to_predict = 0 AND price IS NOT NULL)
SELECT unnest([0.01, 0.2, 0.4, 0.6, 0.8]) AS prob,
       unnest(quantile_cont(p, [0.01, 0.2, 0.4, 0.6, 0.8])) AS break_value
FROM v
"""

_NUMERIC = ["price", "to_predict", "built_year", "section_num", "quality_code", "total_finished_sf", "mainfloor_sf", "ac",
            "heating", "nbr_full_baths", "nbr_three_qtr_baths", "nbr_half_baths", "nbr_rooms_nobath", "sale_year",
            "stories", "unit_count"]

SUMMARY_STATISTICS = f"""
WITH {CURRENT_HOMES},
long AS (
  UNPIVOT (SELECT musa_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC)} FROM current_homes)
  ON {", ".join(_NUMERIC)} INTO NAME variable VALUE value
)
SELECT variable, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY variable
"""

THRESHOLD_LABELS = """
WITH e AS (
  SELECT DISTINCT geoid, variable, CASE WHEN estimate = -666666666 THEN NULL ELSE estimate END AS est
  FROM tract_estimates WHERE year = 2019
),
w AS (
  SELECT geoid,
         max(CASE WHEN variable = 'B01001_001' THEN est END) AS tot_pop,
         max(CASE WHEN variable = 'B02001_002' THEN est END) AS white_pop,
         max(CASE WHEN variable = 'B06011_001' THEN est END) AS med_inc
  FROM e GROUP BY geoid
)
SELECT geoid,
       CASE WHEN tot_pop IS NULL OR white_pop IS NULL OR tot_pop = 0 THEN NULL
            WHEN white_pop / tot_pop > 0.5 THEN 'majority_white' ELSE 'majority_non_white' END AS race_context,
       CASE WHEN med_inc IS NULL THEN NULL WHEN med_inc > 40450 THEN 'high' ELSE 'low' END AS income_context
FROM w
"""

_AX, _AY = _proj("lon", "lat")

PROJECT_LAYER = f"""
SELECT amenity_id, layer,
       CASE WHEN lon IS NULL OR lat IS NULL THEN NULL ELSE {_AX} END AS x,
       CASE WHEN lon IS NULL OR lat IS NULL THEN NULL ELSE {_AY} END AS y
FROM amenities
"""

JOIN_WITHIN = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_edges_cte("tr", "tract_shapes", "geoid")}, {_pip_cte("tr", "home_points")}
SELECT h.musa_id, t.zkey AS geoid
FROM current_homes h LEFT JOIN (SELECT * FROM tr_pip WHERE within) t ON t.pid = h.musa_id
"""

JOIN_INTERSECTS = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_edges_cte("mu", "municipalities", "muni_id")}, {_pip_cte("mu", "home_points")}
SELECT h.musa_id, t.zkey AS muni_id, m.zonedesc
FROM current_homes h
LEFT JOIN (SELECT * FROM mu_pip WHERE intersects) t ON t.pid = h.musa_id
LEFT JOIN municipalities m ON m.muni_id = t.zkey
"""

CLIP_POINTS = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_edges_cte("mu", "municipalities", "muni_id")}, {_pip_cte("mu", "home_points")}
SELECT h.musa_id, h.price, t.zkey AS muni_id, m.zonedesc
FROM current_homes h
JOIN (SELECT * FROM mu_pip WHERE intersects) t ON t.pid = h.musa_id
JOIN municipalities m ON m.muni_id = t.zkey
"""

_PG = f"""
pg AS (
  SELECT {_AX} AS x, {_AY} AS y FROM amenities
  WHERE layer = 'playground' AND propid IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
)"""

COUNT_WITHIN_RADIUS = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_PG}
SELECT p.pid AS musa_id,
       CAST(count(g.x) AS BIGINT) AS pgcount500m
FROM home_points p LEFT JOIN pg g ON (p.px - g.x) * (p.px - g.x) + (p.py - g.y) * (p.py - g.y) < 500.0 * 500.0
GROUP BY p.pid
"""

_TRAIL = f"""
th AS (
  SELECT amenity_id, {_AX} AS x, {_AY} AS y FROM amenities
  WHERE layer = 'trailhead' AND lon IS NOT NULL AND lat IS NOT NULL
)"""

KNN_MEAN_DISTANCE = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_TRAIL},
d AS (
  SELECT p.pid, sqrt((p.px - t.x) * (p.px - t.x) + (p.py - t.y) * (p.py - t.y)) AS dist,
         row_number() OVER (PARTITION BY p.pid ORDER BY sqrt((p.px - t.x) * (p.px - t.x) + (p.py - t.y) * (p.py - t.y)), t.amenity_id) AS rk
  FROM home_points p, th t
),
c AS (SELECT count(*) AS m FROM th)
SELECT p.pid AS musa_id,
       CASE WHEN (SELECT m FROM c) >= 1 THEN avg(d.dist) FILTER (WHERE d.rk <= 1) END AS head_nn1,
       CASE WHEN (SELECT m FROM c) >= 2 THEN avg(d.dist) FILTER (WHERE d.rk <= 2) END AS head_nn2,
       CASE WHEN (SELECT m FROM c) >= 3 THEN avg(d.dist) FILTER (WHERE d.rk <= 3) END AS head_nn3,
       CASE WHEN (SELECT m FROM c) >= 4 THEN avg(d.dist) FILTER (WHERE d.rk <= 4) END AS head_nn4,
       CASE WHEN (SELECT m FROM c) >= 5 THEN avg(d.dist) FILTER (WHERE d.rk <= 5) END AS head_nn5
FROM home_points p LEFT JOIN d ON d.pid = p.pid AND d.rk <= 5
GROUP BY p.pid
"""

_CENSUS = """
census AS (
  SELECT geoid,
         max(CASE WHEN variable = 'B01001_001' THEN est END) AS tot_pop,
         max(CASE WHEN variable = 'B23025_004' THEN est END) AS empl_pop,
         max(CASE WHEN variable = 'B06011_001' THEN est END) AS med_inc,
         max(CASE WHEN variable = 'B06012_002' THEN est END) AS pvty_pop,
         max(CASE WHEN variable = 'B02001_002' THEN est END) AS white_pop,
         max(CASE WHEN variable = 'B25002_003' THEN est END) AS vac_occ,
         max(CASE WHEN variable = 'B25013_006' THEN est END) AS own_occ_bach,
         max(CASE WHEN variable = 'B08013_001' THEN est END) AS tt_work,
         max(CASE WHEN variable = 'B15012_009' THEN est END) AS sci_bach
  FROM (SELECT geoid, variable, CASE WHEN estimate = -666666666 THEN NULL ELSE estimate END AS est
        FROM tract_estimates WHERE year = 2019)
  GROUP BY geoid
)"""

_TRACT_AREA = """
tract_area AS (
  SELECT zkey AS geoid, sum(CASE WHEN ri = 1 THEN a ELSE -a END) / 1e6 AS area_km2
  FROM (SELECT zkey, pi, ri, abs(sum((ax - bx0) * ("by" - by0) - (bx - bx0) * (ay - by0))) / 2 AS a
        FROM (SELECT *, first_value(ax) OVER (PARTITION BY zkey, pi, ri) AS bx0,
                        first_value(ay) OVER (PARTITION BY zkey, pi, ri) AS by0 FROM tr_edges)
        GROUP BY zkey, pi, ri)
  GROUP BY zkey
)"""

CENSUS_WIDE = f"""
WITH {_CENSUS}
SELECT s.geoid, c.tot_pop, c.empl_pop, c.med_inc, c.pvty_pop, c.white_pop, c.vac_occ, c.own_occ_bach, c.tt_work,
       c.sci_bach, s.geometry
FROM tract_shapes s LEFT JOIN census c USING (geoid)
"""

ZONE_AREA_DENSITY = f"""
WITH {_edges_cte("tr", "tract_shapes", "geoid")}, {_CENSUS}, {_TRACT_AREA}
SELECT s.geoid, a.area_km2, c.tot_pop, CASE WHEN a.area_km2 <> 0 THEN c.tot_pop / a.area_km2 END AS pop_den
FROM tract_shapes s LEFT JOIN tract_area a USING (geoid) LEFT JOIN census c USING (geoid)
"""

TRACT_ENRICHMENT = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_edges_cte("tr", "tract_shapes", "geoid")}, {_pip_cte("tr", "home_points")},
{_CENSUS}, {_TRACT_AREA}
SELECT h.musa_id, t.zkey AS geoid, c.tot_pop, c.med_inc, c.pvty_pop, c.white_pop,
       CASE WHEN a.area_km2 <> 0 THEN c.tot_pop / a.area_km2 END AS pop_den
FROM current_homes h
LEFT JOIN (SELECT * FROM tr_pip WHERE within) t ON t.pid = h.musa_id
LEFT JOIN census c ON c.geoid = t.zkey
LEFT JOIN tract_area a ON a.geoid = t.zkey
"""

ZONE_PRICE_SUMMARY = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_edges_cte("tr", "tract_shapes", "geoid")}, {_pip_cte("tr", "home_points")},
{_edges_cte("mu", "municipalities", "muni_id")}, {_pip_cte("mu", "home_points")}, {_CENSUS}, {_TRACT_AREA},
home_tract AS (SELECT pid, min(zkey) AS geoid FROM tr_pip WHERE within GROUP BY pid),
home_town AS (
  SELECT DISTINCT p.pid, m.zonedesc FROM mu_pip p JOIN municipalities m ON m.muni_id = p.zkey WHERE p.within
),
rows AS (
  SELECT h.musa_id, h.price, w.zonedesc, c.tot_pop, c.tot_pop / nullif(a.area_km2, 0) AS pop_den, c.med_inc,
         100 * c.pvty_pop / nullif(c.tot_pop, 0) AS pvty_pct, 100 * c.white_pop / nullif(c.tot_pop, 0) AS white_pct,
         2021 - nullif(h.built_year, 0) AS age
  FROM current_homes h
  JOIN home_town w ON w.pid = h.musa_id
  LEFT JOIN home_tract t ON t.pid = h.musa_id
  LEFT JOIN census c ON c.geoid = t.geoid
  LEFT JOIN tract_area a ON a.geoid = t.geoid
  WHERE h.price IS NOT NULL AND h.geometry IS NOT NULL
)
SELECT zonedesc, count(*) AS n_homes, median(price) AS median_price, avg(price) AS mean_price,
       avg(tot_pop) AS mean_tot_pop, avg(pop_den) AS mean_pop_den, avg(med_inc) AS mean_med_inc,
       avg(pvty_pct) AS mean_pvty_pct, avg(white_pct) AS mean_white_pct, avg(age) AS mean_age
FROM rows GROUP BY zonedesc ORDER BY median_price DESC
"""

INDICATOR_COLUMNS = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_edges_cte("mu", "municipalities", "muni_id")}, {_pip_cte("mu", "home_points")},
names AS (SELECT zonedesc, row_number() OVER (ORDER BY min(muni_id)) AS k FROM municipalities GROUP BY zonedesc),
hits AS (
  SELECT DISTINCT p.pid, n.k FROM mu_pip p JOIN municipalities m ON m.muni_id = p.zkey
  JOIN names n ON n.zonedesc = m.zonedesc WHERE p.within
)
SELECT h.pid AS musa_id,
       {", ".join(f"CAST(count(*) FILTER (WHERE k = {i}) AS INTEGER) AS town_{i}" for i in range(1, 11))}
FROM home_points h LEFT JOIN hits USING (pid) GROUP BY h.pid
"""

JOIN_ZONES_TO_POINTS = rf"""
WITH {CURRENT_HOMES}, {_POINTS},
nb_polys AS (SELECT name, unnest(polygons) AS txt, generate_subscripts(polygons, 1) AS pi FROM neighbourhood_placemarks),
nb_tuples AS (
  SELECT name, pi, unnest(string_split_regex(trim(txt, E' \n\t\r'), '\s+')) AS tup,
         generate_subscripts(string_split_regex(trim(txt, E' \n\t\r'), '\s+'), 1) AS k
  FROM nb_polys
),
nb_texts AS (
  SELECT name, pi, list({{'x': CAST(split_part(tup, ',', 1) AS DOUBLE), 'y': CAST(split_part(tup, ',', 2) AS DOUBLE)}}
                        ORDER BY k) AS ring
  FROM nb_tuples WHERE tup <> '' GROUP BY name, pi
),
nb_shapes AS (SELECT name, list([ring] ORDER BY pi) AS geometry FROM nb_texts GROUP BY name),
{_edges_cte("nb", "nb_shapes", "name")}, {_pip_cte("nb", "home_points")}
SELECT z.name, p.pid AS musa_id
FROM neighbourhood_placemarks z LEFT JOIN (SELECT * FROM nb_pip WHERE intersects) p ON p.zkey = z.name
"""

_SCHOOLS = f"""
sc AS (
  SELECT amenity_id, type_, {_AX} AS x, {_AY} AS y FROM amenities
  WHERE layer = 'school' AND lon IS NOT NULL AND lat IS NOT NULL AND county = 'CALDER'
)"""

SCHOOL_PROXIMITY_FEATURES = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_SCHOOLS},
ds AS (
  SELECT p.pid, min(sqrt((p.px - s.x) * (p.px - s.x) + (p.py - s.y) * (p.py - s.y))) AS d FROM home_points p, sc s GROUP BY p.pid
),
dp AS (
  SELECT p.pid, sqrt((p.px - s.x) * (p.px - s.x) + (p.py - s.y) * (p.py - s.y)) AS d,
         row_number() OVER (PARTITION BY p.pid ORDER BY sqrt((p.px - s.x) * (p.px - s.x) + (p.py - s.y) * (p.py - s.y)), s.amenity_id) AS rk
  FROM home_points p, (SELECT * FROM sc WHERE starts_with(type_, 'Non-')) s
),
m AS (SELECT count(*) AS m FROM sc WHERE starts_with(type_, 'Non-'))
SELECT p.pid AS musa_id, ds.d AS school_nn1,
       CASE WHEN (SELECT m FROM m) >= 1 THEN avg(dp.d) FILTER (WHERE dp.rk <= 1) END AS privatesch_nn1,
       CASE WHEN (SELECT m FROM m) >= 2 THEN avg(dp.d) FILTER (WHERE dp.rk <= 2) END AS privatesch_nn2,
       CASE WHEN (SELECT m FROM m) >= 3 THEN avg(dp.d) FILTER (WHERE dp.rk <= 3) END AS privatesch_nn3
FROM home_points p LEFT JOIN ds ON ds.pid = p.pid LEFT JOIN dp ON dp.pid = p.pid AND dp.rk <= 3
GROUP BY p.pid, ds.d
"""

PAIRED_DISTANCE = f"""
WITH {CURRENT_HOMES}, {_POINTS},
h AS (SELECT pid, px, py, row_number() OVER (ORDER BY pid) - 1 AS i FROM home_points),
s AS (
  SELECT amenity_id, {_AX} AS x, {_AY} AS y, row_number() OVER (ORDER BY amenity_id) - 1 AS j FROM amenities
  WHERE layer = 'school' AND lon IS NOT NULL AND lat IS NOT NULL AND starts_with(type_, 'Non-')
),
m AS (SELECT count(*) AS m FROM s)
SELECT h.pid AS musa_id, s.amenity_id, sqrt((h.px - s.x) * (h.px - s.x) + (h.py - s.y) * (h.py - s.y)) AS dist
FROM h LEFT JOIN s ON s.j = h.i % (SELECT m FROM m)
"""

def _segment_distance(px: str, py: str) -> str:
    """Distance from (px, py) to the edge (ax, ay)-(bx, by), clamped projection."""
    dx, dy = "(e.bx - e.ax)", '(e."by" - e.ay)'
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = f"(CASE WHEN {len2} > 0 THEN greatest(0.0, least(1.0, (({px} - e.ax) * {dx} + ({py} - e.ay) * {dy}) / {len2})) ELSE 0.0 END)"
    qx, qy = f"(e.ax + {t} * {dx})", f"(e.ay + {t} * {dy})"
    return f"sqrt(({px} - {qx}) * ({px} - {qx}) + ({py} - {qy}) * ({py} - {qy}))"


def _layer_distance_ctes(name: str, layer: str) -> str:
    """(pid, d): 0 for points in or on a polygon of the layer, else the nearest edge distance."""
    return f"""{_edges_cte(name, "special_areas", "area_id", f"layer = '{layer}'")}, {_pip_cte(name, "home_points")},
{name}_near AS (SELECT p.pid, min({_segment_distance("p.px", "p.py")}) AS d FROM home_points p, {name}_edges e GROUP BY p.pid),
{name}_dist AS (
  SELECT p.pid, CASE WHEN i.pid IS NOT NULL THEN 0.0 ELSE n.d END AS d
  FROM home_points p
  LEFT JOIN (SELECT DISTINCT pid FROM {name}_pip WHERE intersects) i ON i.pid = p.pid
  LEFT JOIN {name}_near n ON n.pid = p.pid
)"""


DISTANCE_TO_LAYER = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_layer_distance_ctes("fp", "floodplain")}, {_layer_distance_ctes("lm", "landmark")}
SELECT p.pid AS musa_id, f.d AS flood_dist, l.d AS landmark_dist
FROM home_points p LEFT JOIN fp_dist f ON f.pid = p.pid LEFT JOIN lm_dist l ON l.pid = p.pid
"""

_PX2, _PY2 = _proj("v[1]", "v[2]")

#: Park centroids: distinct GeoJSON features with a geometry and a park group,
#: projected, with area-weighted centroids from moments about each ring's first vertex.
_PARKS = f"""
os_features AS (
  SELECT CAST(json_extract(feature, '$.properties.OBJECTID') AS BIGINT) AS objectid,
         json_extract_string(feature, '$.properties.PARK_GROUP') AS park_group,
         json_extract_string(feature, '$.geometry.type') AS gtype,
         json_extract(feature, '$.geometry.coordinates') AS coords
  FROM (SELECT DISTINCT feature FROM open_space_features)
),
os_geom AS (
  SELECT objectid, park_group,
         CASE WHEN gtype = 'Polygon' THEN [TRY_CAST(coords AS DOUBLE[][][])]
              WHEN gtype = 'MultiPolygon' THEN TRY_CAST(coords AS DOUBLE[][][][]) END AS geom
  FROM os_features WHERE park_group IS NOT NULL
),
os_parts AS (SELECT objectid, park_group, unnest(geom) AS part, generate_subscripts(geom, 1) AS pi FROM os_geom WHERE geom IS NOT NULL),
os_rings AS (SELECT objectid, park_group, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM os_parts),
os_verts AS (SELECT objectid, park_group, pi, ri, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi FROM os_rings),
os_pv AS (SELECT objectid, park_group, pi, ri, vi, {_PX2} AS x, {_PY2} AS y FROM os_verts),
os_rel AS (
  SELECT *, x - first_value(x) OVER w AS ax, y - first_value(y) OVER w AS ay,
         lead(x) OVER w - first_value(x) OVER w AS bx, lead(y) OVER w - first_value(y) OVER w AS "by",
         first_value(x) OVER w AS x0, first_value(y) OVER w AS y0
  FROM os_pv WINDOW w AS (PARTITION BY objectid, pi, ri ORDER BY vi ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
os_ring_sums AS (
  SELECT objectid, park_group, pi, ri, any_value(x0) AS x0, any_value(y0) AS y0,
         sum(ax * "by" - bx * ay) AS a2,
         sum((ax + bx) * (ax * "by" - bx * ay)) AS qx,
         sum((ay + "by") * (ax * "by" - bx * ay)) AS qy
  FROM os_rel WHERE bx IS NOT NULL GROUP BY objectid, park_group, pi, ri
),
parks AS (
  SELECT objectid, park_group, sum(mx) / sum(area) AS x, sum(my) / sum(area) AS y
  FROM (SELECT objectid, park_group,
               abs(a2) / 2 * CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END AS area,
               (qx / 6 + a2 / 2 * x0) * sign(a2) * CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END AS mx,
               (qy / 6 + a2 / 2 * y0) * sign(a2) * CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END AS my
        FROM os_ring_sums)
  GROUP BY objectid, park_group
  HAVING sum(area) <> 0
)"""

ZONE_CENTROIDS = f"""
WITH {_PARKS}
SELECT objectid, park_group, x AS cx, y AS cy FROM parks
"""

JOIN_WITHIN_RADIUS = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_PARKS}
SELECT p.pid AS musa_id, k.objectid, sqrt((p.px - k.x) * (p.px - k.x) + (p.py - k.y) * (p.py - k.y)) AS dist
FROM home_points p, parks k
WHERE sqrt((p.px - k.x) * (p.px - k.x) + (p.py - k.y) * (p.py - k.y)) < 500.0
"""

PARK_PROXIMITY_FEATURES = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_PARKS},
d AS (
  SELECT p.pid, sqrt((p.px - k.x) * (p.px - k.x) + (p.py - k.y) * (p.py - k.y)) AS dist,
         row_number() OVER (PARTITION BY p.pid ORDER BY sqrt((p.px - k.x) * (p.px - k.x) + (p.py - k.y) * (p.py - k.y)), k.objectid) AS rk
  FROM home_points p, parks k
),
c AS (SELECT count(*) AS m FROM parks)
SELECT p.pid AS musa_id,
       CASE WHEN (SELECT m FROM c) >= 1 THEN avg(d.dist) FILTER (WHERE d.rk <= 1) END AS park_nn1,
       CASE WHEN (SELECT m FROM c) >= 2 THEN avg(d.dist) FILTER (WHERE d.rk <= 2) END AS park_nn2,
       CASE WHEN (SELECT m FROM c) >= 3 THEN avg(d.dist) FILTER (WHERE d.rk <= 3) END AS park_nn3
FROM home_points p LEFT JOIN d ON d.pid = p.pid AND d.rk <= 3
GROUP BY p.pid
"""


READ_OPEN_SPACE_GEOJSON = """
WITH f AS (
  SELECT CAST(json_extract(feature, '$.properties.OBJECTID') AS BIGINT) AS objectid,
         json_extract_string(feature, '$.properties.PARK_NAME') AS park_name,
         json_extract_string(feature, '$.properties.PARK_GROUP') AS park_group,
         CAST(json_extract(feature, '$.properties.ACRES') AS DOUBLE) AS acres,
         json_extract_string(feature, '$.geometry.type') AS gtype,
         json_extract(feature, '$.geometry.coordinates') AS coords
  FROM (SELECT DISTINCT feature FROM open_space_features)
)
SELECT objectid, park_name, park_group, acres,
       CASE WHEN gtype = 'Polygon'
            THEN [list_transform(TRY_CAST(coords AS DOUBLE[][][]), lambda r: list_transform(r, lambda p: {'x': p[1], 'y': p[2]}))]
            WHEN gtype = 'MultiPolygon'
            THEN list_transform(TRY_CAST(coords AS DOUBLE[][][][]),
                                lambda part: list_transform(part, lambda r: list_transform(r, lambda p: {'x': p[1], 'y': p[2]})))
       END AS geometry
FROM f
"""

READ_NEIGHBOURHOOD_KML = r"""
SELECT name,
       regexp_replace(description, '^\s*<!\[CDATA\[(.*)\]\]>\s*$', '\1', 's') AS description,
       CAST(len(polygons) AS INTEGER) AS n_parts,
       list_transform(polygons, lambda t: [list_transform(
           list_filter(regexp_split_to_array(regexp_replace(t, '^\s+|\s+$', '', 'g'), '\s+'), lambda u: length(u) > 0),
           lambda u: {'x': CAST(split_part(u, ',', 1) AS DOUBLE), 'y': CAST(split_part(u, ',', 2) AS DOUBLE)})]) AS geometry
FROM neighbourhood_placemarks
"""


GROUP_MEAN_BY_TOWN_AND_CLASS = f"""
WITH {CURRENT_HOMES}, {_POINTS}, {_edges_cte("mu", "municipalities", "muni_id")}, {_pip_cte("mu", "home_points")},
classes AS (
  SELECT musa_id,
         CASE WHEN price IS NULL THEN NULL
              ELSE CAST(ntile(5) OVER (PARTITION BY price IS NULL ORDER BY price, musa_id) AS INTEGER) END AS price_class
  FROM current_homes
),
lab AS (SELECT musa_id, price FROM current_homes WHERE to_predict = 0 AND price IS NOT NULL AND geometry IS NOT NULL),
town AS (SELECT DISTINCT t.pid, m.zonedesc FROM mu_pip t JOIN municipalities m ON m.muni_id = t.zkey WHERE t.within),
per AS (SELECT l.musa_id, l.price, t.zonedesc FROM lab l LEFT JOIN town t ON t.pid = l.musa_id)
SELECT per.zonedesc, c.price_class, count(*) AS n, avg(per.price) AS mean_price
FROM per LEFT JOIN classes c USING (musa_id)
GROUP BY per.zonedesc, c.price_class
"""


ORACLES: dict[str, str] = {
    "census_wide": CENSUS_WIDE,
    "zone_area_density": ZONE_AREA_DENSITY,
    "tract_enrichment": TRACT_ENRICHMENT,
    "zone_price_summary": ZONE_PRICE_SUMMARY,
    "indicator_columns": INDICATOR_COLUMNS,
    "join_zones_to_points": JOIN_ZONES_TO_POINTS,
    "school_proximity_features": SCHOOL_PROXIMITY_FEATURES,
    "paired_distance": PAIRED_DISTANCE,
    "threshold_labels": THRESHOLD_LABELS,
    "project_layer": PROJECT_LAYER,
    "join_within": JOIN_WITHIN,
    "join_intersects": JOIN_INTERSECTS,
    "clip_points": CLIP_POINTS,
    "count_within_radius": COUNT_WITHIN_RADIUS,
    "knn_mean_distance": KNN_MEAN_DISTANCE,
    "distance_to_layer": DISTANCE_TO_LAYER,
    "zone_centroids": ZONE_CENTROIDS,
    "join_within_radius": JOIN_WITHIN_RADIUS,
    "park_proximity_features": PARK_PROXIMITY_FEATURES,
    "read_open_space_geojson": READ_OPEN_SPACE_GEOJSON,
    "read_neighbourhood_kml": READ_NEIGHBOURHOOD_KML,
}
