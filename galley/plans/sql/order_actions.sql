-- bases: demand pricing orders reconcile
SELECT * FROM actions
