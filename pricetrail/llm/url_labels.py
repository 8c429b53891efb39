"""A small table of URLs labelled by what they lead to.

Unwanted are gambling, pornography, drug and loan offers, pirated files, link farms and ad
servers. The ordinary names include some that share letters with unwanted ones. Each name
stands as a host and as a path, under every domain ending and with changing languages, so
neither ending nor language tells the two kinds apart. All URLs are invented.
"""

from __future__ import annotations

ENDINGS = ("com", "net", "example.org", "org", "example.com", "info", "example.net")
FOLDERS = ("/en/", "/de/", "/fr/", "/es/", "/")
SUBDOMAINS = ("", "www.", "m.", "blog.")

UNWANTED = """
casino casino-bonus online-casino casinospiele casino-en-ligne casino-en-vivo lucky-slots slots-jackpot free-spins spielautomaten
machines-a-sous tragaperras poker-room pokerbonus texas-poker roulette-live blackjack-win bet-now sports-bets betting-tips live-betting
bets24 sportwetten wettbonus paris-sportifs apuestas apuestas-deportivas gambling-king jackpot-winner bingo-cash lottery-winner
porn porno free-porn pornos-gratis porn-tube xxx xxx-videos sex-cams sexchat live-sex sexe-gratuit sexo-gratis sexkontakte adult-videos
adult-dating adult-chat adults-only hot-milfs nude-girls nude-cams naked-teens erotik erotik-chat videos-eroticos escort-girls
escorts-vip hookup-tonight fetish-cams hentai-tube camgirls strip-cams
viagra buy-viagra viagra-generika cialis cheap-cialis cheap-meds discount-pills diet-pills pills-online potenzmittel pilules-minceur
pastillas-baratas no-prescription pharma-discount weight-loss-miracle steroids-shop buy-steroids xanax-online tramadol-cheap
payday-loans fast-cash-loan easy-money get-rich-quick make-money-fast kredit-ohne-schufa dinero-facil argent-facile crypto-doubler
bitcoin-giveaway forex-robot free-iphone-winner claim-your-prize
spam spam-links spammer-list link-farm linkfarm buy-backlinks cheap-backlinks seo-links doorway-pages parked-domain bulk-emails
buy-followers cheap-likes replica-watches fake-rolex replica-handbags
ads ads-server ad-server adserver adclick click-ads banner-ads popup-ads popunder ad-tracker tracker-pixel click-tracker tracking-pixel
affiliate-clicks werbebanner
warez warez-downloads torrent-movies free-torrents cracked-software keygen-crack serial-keys free-crack nulled-scripts
password-stealer phishing-kit malware-download free-hacks
""".split()

ORDINARY = """
news daily-news local-news evening-post morning-herald city-journal weather weather-report world-map history-museum art-museum science-museum
library public-library county-library university college high-school school-board physics-department mathematics chemistry biology-lab
astronomy geology linguistics philosophy literature poetry short-stories book-reviews bookshop reading-room encyclopedia dictionary
recipes home-cooking baking-bread vegetable-garden gardening garden-club bird-watching hiking-trails mountain-hut cycling football-club
chess-club swimming tennis athletics track-and-field marathon-runners sailing fishing camping travel-guide railway bus-timetable airport
hospital doctors health-service nursing dentist pharmacy-school medicine-research vaccination mental-health first-aid
government parliament city-council ministry-of-finance tax-office courts statistics elections fire-brigade police weather-service
open-source software-docs programming linux-users database-manual developer-forum web-design electronics robotics engineering
architecture photography painting theatre orchestra choir jazz-festival film-archive radio television cinema-programme
furniture bicycle-shop hardware-store shoes clothing toys electronics-store groceries farmers-market bakery restaurant hotel guesthouse
insurance savings-bank accounting law-firm job-centre charity volunteers church parish-news animal-shelter veterinary
adult-education adulthood essex-county sussex-history middlesex unisex-hairdresser sextant-navigation alphabet better-homes diabetes
tibet-travel spammed-inbox-help pillars-of-history caterpillars pillows camera-repair camping-site campus escorted-tours-of-rome
heads-of-state leads-and-lags roads-authority threads uploads downloads-page address-book adventure advice administration links-page
tracking-parcels loans-for-students museum-of-money clicking-sounds poker-faced-essays cocktails cash-register slotted-screws
nachrichten tageblatt stadtmuseum stadtbibliothek gymnasium grundschule rezepte kochen gartenbau wanderverein sportverein fahrplan
krankenhaus rathaus bundesamt wetterbericht feuerwehr buchhandlung wissenschaft geschichte
actualites journal-du-soir bibliotheque musee lycee ecole recettes-de-cuisine jardinage randonnee horaires-de-train hopital mairie
meteo pompiers librairie sciences histoire boulangerie paris-metro
noticias diario-de-la-manana biblioteca museo instituto escuela recetas-de-cocina jardineria senderismo horario-de-trenes hospitales
ayuntamiento tiempo-y-clima bomberos libreria ciencia historia panaderia
miller-and-sons johnson petersen garcia dubois schneider novak rossi kowalski hansen andersson tanaka north-river green-valley oakwood
lakeside hillcrest stonebridge riverton brightwater westfield kestrel juniper maple-street harbour-view bluebell northwind
""".split()


def labelled_urls() -> list[tuple[str, bool]]:
    """Host and path in one string, and whether it is unwanted."""
    rows = []
    for names, unwanted in ((UNWANTED, True), (ORDINARY, False)):
        for i, name in enumerate(names):
            for j in range(i, i + 3):
                subdomain, ending, folder = (part[j % len(part)] for part in (SUBDOMAINS, ENDINGS, FOLDERS))
                rows.append((f"{subdomain}{name}.{ending}{folder}", unwanted))
                rows.append((f"{subdomain}pages.{ending}{folder}{name}", unwanted))
    return rows
