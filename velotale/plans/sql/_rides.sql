-- Current activities that are bike rides.
SELECT * FROM {{_current}} c WHERE lower(c.type) IN ('ride', 'cycling')
