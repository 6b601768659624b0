-- uses: loaded_occupancy_list_hist
SELECT * EXCLUDE (drop_date), od_date || ' - ' || train_number || ' - ' || od AS train_key
FROM loaded_occupancy_list_hist
