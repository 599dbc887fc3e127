-- The UTC instant of each valid ISO time among time_texts.
time_parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^\s*(\d{4})(?:-(\d\d)(?:-(\d\d)(?:[ T](\d\d)(?::(\d\d)(?::(\d\d)(?:\.(\d+))?)?)?'
            || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?)?)?\s*$',
        ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'oh', 'om']))
    FROM time_texts
),
time_numbers AS (
    SELECT text,
        try_cast(y || '-' || coalesce(nullif(mo, ''), '01') || '-' || coalesce(nullif(d, ''), '01')
            AS DATE) AS day,
        ('0' || h)::INT AS hours, ('0' || mi)::INT AS minutes, ('0' || s)::INT AS secs,
        rpad(fraction, 6, '0')::INT AS micros, ('0' || om)::INT AS offset_minute,
        if(sign = '-', -1, 1) * (('0' || oh)::INT * 60 + ('0' || om)::INT) AS offset_minutes
    FROM time_parts
    WHERE y NOT IN ('', '0000')
),
instants AS (
    SELECT text,
        day::TIMESTAMP + to_minutes(hours * 60 + minutes - offset_minutes)
            + to_microseconds(secs * 1000000 + micros) AS instant
    FROM time_numbers
    WHERE day IS NOT NULL AND hours < 24 AND minutes < 60 AND secs < 60
        AND offset_minute < 60 AND abs(offset_minutes) <= 18 * 60
)
