FROM ${daily_business_kpis}
