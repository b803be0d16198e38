WITH {{merged_blocks}}
SELECT lower(hex(hash)) AS hash, firstseen, lower(hex(prevhash)) AS prevhash FROM merged_blocks
