WITH RECURSIVE {{placed_blocks}}
SELECT lower(hex(hash)) AS hash, lower(hex(parent)) AS prevhash, lower(hex(root)) AS root, height, on_best_chain
FROM placed_blocks
