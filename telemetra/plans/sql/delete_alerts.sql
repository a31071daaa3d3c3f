SELECT * FROM fleet_alerts WHERE alert_id NOT IN (SELECT alert_id FROM alert_actions WHERE action = 'delete')
