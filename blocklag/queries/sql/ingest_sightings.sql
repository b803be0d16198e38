{{merged_inventory}}
