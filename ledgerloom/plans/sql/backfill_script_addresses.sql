WITH RECURSIVE kinds AS (
    SELECT txid, output_index, address, split_part(script_text, ' ', 2) AS pushed,
        concat(script_length, ' ', script_text) AS shown,
        CASE WHEN address IS NOT NULL THEN 'kept'
            WHEN regexp_full_match(shown, '23 OP_HASH160 [0-9a-f]{40} OP_EQUAL') THEN 'p2sh'
            WHEN regexp_full_match(shown, '22 0 [0-9a-f]{40}') THEN 'p2wpkh'
            WHEN regexp_full_match(shown, '34 0 [0-9a-f]{64}') THEN 'p2wsh'
            WHEN regexp_full_match(shown, '34 1 [0-9a-f]{64}') THEN 'p2tr'
            ELSE 'none' END AS kind
    FROM outputs
),
-- Base58Check, by long division of 25 bytes that are held as their high 13 and their low 12.
checked AS (
    SELECT DISTINCT pushed, [
        ('0x' || byte)::INT::HUGEINT FOR byte IN regexp_extract_all(
            '05' || pushed || left(sha256(unhex(sha256(unhex('05' || pushed)))), 8), '..'
        )
    ] AS bytes
    FROM kinds WHERE kind = 'p2sh'
),
divided AS (
    SELECT pushed, '' AS digits,
        list_reduce(bytes[:13], lambda a, b: 256 * a + b) AS high,
        list_reduce(bytes[14:], lambda a, b: 256 * a + b) AS low
    FROM checked
    UNION ALL
    SELECT pushed,
        '123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz'[(rest % 58)::INT + 1]
            || digits,
        high // 58, rest // 58
    FROM (SELECT *, ((high % 58) << 96) + low AS rest FROM divided WHERE high + low > 0)
),
-- Bech32 and Bech32m: the version, the program in groups of five bits, and a checksum.
grouped AS (
    SELECT kind, pushed, [(kind = 'p2tr')::BIGINT] || [
        ('0b' || rpad(five, 5, '0'))::BIGINT
        FOR five IN regexp_extract_all(unhex(pushed)::BIT::VARCHAR, '.{1,5}')
    ] AS digits
    FROM (SELECT DISTINCT kind, pushed FROM kinds WHERE kind IN ('p2wpkh', 'p2wsh', 'p2tr'))
),
summed AS (
    SELECT *, xor(if(kind = 'p2tr', 734539939, 1), list_reduce(
        [1, 3, 3, 0, 2, 3] || digits || [0, 0, 0, 0, 0, 0],
        lambda state, digit: list_bit_xor([
            (state % 33554432) * 32, digit,
            (state >> 25 & 1) * 996825010, (state >> 26 & 1) * 642813549,
            (state >> 27 & 1) * 513874426, (state >> 28 & 1) * 1027748829,
            (state >> 29 & 1) * 705979059
        ])
    )) AS checksum
    FROM grouped
),
encoded AS (
    SELECT 'p2sh' AS kind, pushed, digits AS gained FROM divided WHERE high + low = 0
    UNION ALL
    SELECT kind, pushed, 'bc1' || array_to_string([
        'qpzry9x8gf2tvdw0s3jn54khce6mua7l'[digit + 1]
        FOR digit IN digits || [checksum >> shift & 31 FOR shift IN range(25, -1, -5)]
    ], '')
    FROM summed
)
SELECT txid, output_index, coalesce(o.address, gained) AS address, kind, (
    SELECT count(*) FROM spends s
    WHERE s.prev_txid = o.txid AND s.prev_index = o.output_index
        AND coalesce(s.signer_address, gained) = coalesce(o.address, gained)
) AS signed_spends
FROM kinds o LEFT JOIN encoded USING (kind, pushed)
