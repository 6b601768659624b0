-- uses: tickets
SELECT train_departure_date_short, train_number, class, od, total_occupancy,
       ifnull(profiles['Adult'], 0)::BIGINT AS tickets_adult,
       ifnull(profiles['Children'], 0)::BIGINT AS tickets_children,
       ifnull(profiles['Infant'], 0)::BIGINT AS tickets_infant,
       ifnull(profiles['Carer Adult'], 0)::BIGINT AS tickets_carer_adult,
       ifnull(profiles['Carer Children'], 0)::BIGINT AS tickets_carer_children,
       ifnull(profiles['PRM Adult'], 0)::BIGINT AS tickets_prm_adult,
       ifnull(profiles['PRM Children'], 0)::BIGINT AS tickets_prm_children,
       ifnull(channels['APP_A'], 0)::BIGINT AS tickets_app_android,
       ifnull(channels['APP_I'], 0)::BIGINT AS tickets_app_ios,
       ifnull(channels['CCS'], 0)::BIGINT AS tickets_app_ccs,
       ifnull(channels['CRM'], 0)::BIGINT AS tickets_app_crm,
       ifnull(channels['OTA'], 0)::BIGINT AS tickets_app_ota,
       ifnull(channels['TOM'], 0)::BIGINT AS tickets_app_tom,
       ifnull(channels['TVM'], 0)::BIGINT AS tickets_app_tvm,
       ifnull(channels['WEB'], 0)::BIGINT AS tickets_app_web,
       ifnull(countries['SA'], 0)::BIGINT AS tickets_saudi,
       ifnull(countries['EG'], 0)::BIGINT AS tickets_egyptian,
       ifnull(countries['PK'], 0)::BIGINT AS tickets_pakistani,
       ifnull(countries['IN'], 0)::BIGINT AS tickets_indian,
       ifnull(countries['YE'], 0)::BIGINT AS tickets_yemeni,
       ifnull(countries['ID'], 0)::BIGINT AS tickets_indonesian,
       ifnull(countries['JO'], 0)::BIGINT AS tickets_jordanian,
       ifnull(countries['US'], 0)::BIGINT AS tickets_usa,
       ifnull(countries['GB'], 0)::BIGINT AS tickets_britain
FROM (
    SELECT train_departure_date_short, train_number, class, od, count(*) AS total_occupancy,
           histogram(profile) AS profiles, histogram(sales_channel) AS channels,
           histogram(nationality) AS countries
    FROM tickets GROUP BY ALL
)
