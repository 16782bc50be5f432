SELECT
    id,
    [
        if(json_type(entry) = 'OBJECT', {
            'day': entry ->> 'day',
            'start': entry ->> 'start',
            'end': entry ->> 'end',
            'is_overnight': entry ->> 'is_overnight'
        }, NULL)
        FOR entry IN from_json(block -> 'open', '["JSON"]')
    ] AS open
FROM (
    SELECT id, unnest(json_extract(business_hours, '$[*]')) AS block
    FROM {{with_hours}}
    WHERE json_valid(business_hours)
)
