"""Labelled web addresses, made up to train the address filter.

They are composed from the words that sites on a topic use. Any table of labelled
addresses can take their place.
"""

from __future__ import annotations

import random

#: Words of sites to block, a topic on each line.
BLOCKED_TOPICS = """
casino casinos poker roulette blackjack baccarat craps slots slot jackpot jackpots gambling gamble gambler bet bets betting bettor wager wagering bookmaker bookie sportsbook odds bingo lottery lotto keno dealer croupier spins stakes highroller holdem payout vegas punter scratchcard parlay
wetten spielbank spielautomaten gluecksspiel apuestas tragaperras ruleta loteria paris sportifs machines sous tirage gratuit einsatz gewinnspiel gewinn premio
porn porno pornography xxx sex sexy sexual nude nudes naked erotic erotica hardcore softcore hentai milf milfs fetish bondage bdsm escort escorts stripper striptease strip hooker hookup webcam webcams cams camgirls camgirl babes babe boobs tits ass pussy cock dick anal orgy orgasm blowjob threesome gangbang lesbian lesbians shemale swingers swinger lingerie playmate playmates topless upskirt voyeur horny slut sluts whore whores fuck fucking adult adults teen teens incest masturbation dildo vibrator brothel
sexo desnuda desnudas putas sexe nue nues salope rencontre coquine nackt ficken geile huren erotik
viagra cialis levitra sildenafil tadalafil xanax valium ambien tramadol oxycontin oxycodone hydrocodone percocet adderall phentermine modafinil steroid steroids anabolic pill pills meds pharmacy prescription noprescription rx painkillers opioid opioids fentanyl generic erection enlargement impotence potency
cannabis weed marijuana cocaine heroin mdma ecstasy lsd ketamine amphetamine meth bong bongs kush darknet vendor counterfeit forged passports
diet slimming slim fatburner burner detox miracle cure keto garcinia weightloss lose weight fat belly wrinkle antiaging testosterone supplement supplements
warez crack cracks cracked cracker keygen keygens serial serials serialz torrent torrents nulled pirate pirated piracy bay rip rips dvdrip leech leeched rapidgator megaupload unlocker activator patcher appz gamez hack hacks hacked cheats aimbot wallhack bootleg camrip putlocker
malware virus viruses trojan trojans ransomware spyware adware rootkit keylogger botnet exploit exploits backdoor worm ddos stresser booter phishing phish phisher spoof spoofed carding cvv dumps skimmer stealer
spam spammer spammers mailer bulk mailing blaster backlink backlinks linkfarm farm seo rank ranking traffic followers likes subscribers clicks bot bots autoblog doorway cloaking guestpost pbn
ad ads adserver adserv adserve advert adverts banner banners popup popups popunder click clicks clicker track tracker trackers tracking pixel pixels doubleclick impression impressions affiliate affiliates retarget retargeting syndication telemetry beacon interstitial redirect monetize
loan loans payday lender lenders lending credit cash advance instant approval debt unsecured borrow refinance creditcheck kredit schnellkredit sofortkredit prestamo prestamos pret rapide
bitcoin doubler crypto forex binary investment profit profits millionaire rich quick riches earn earning earnings money getrich ponzi pyramid hyip mlm passive income airdrop giveaway moonshot pump signals
replica replicas fake fakes knockoff imitation rolex gucci vuitton prada chanel handbag handbags watches outlet designer cheap cheapest discount wholesale superfake luxury
prize prizes winner winners won claim claims reward rewards giftcard sweepstake sweepstakes congratulations voucher freebie freebies lucky inheritance prince
verify verification suspended unlock account update billing confirm signin wallet recovery seed secure login alert urgent refund
hate nazi racist supremacist gore snuff beheading torture extremist jihad bomb explosives weapons ammo
astrology psychic clairvoyant spell spells voodoo curse lovespell fortune
"""

#: Words of sites to allow, a topic on each line.
ALLOWED_TOPICS = """
news newspaper times post herald tribune gazette journal daily weekly press media report reporter editor editorial opinion headline headlines column world local national breaking live today morning evening magazine broadcast radio television channel tv podcast interview
politics election elections vote voter parliament senate congress president minister mayor council city town county state federal government policy law laws legal court courts justice judge lawyer attorney rights citizen public service services department agency embassy passport visa immigration customs census tax taxes budget
science research scientist laboratory lab physics chemistry biology genetics astronomy space moon mars planet star stars telescope rocket satellite climate energy nuclear quantum experiment theory paper papers study studies discovery nature evolution fossil dinosaur geology ocean marine volcano earthquake
mathematics math algebra geometry calculus statistics theorem proof number numbers logic puzzle puzzles probability graph
health doctor doctors hospital clinic medical medicine nurse patient patients surgery dental dentist eye heart cancer diabetes vaccine vaccines disease symptoms treatment therapy mental wellness pregnancy baby child care pharmacy prescription sexual education nutrition diet weight sleep fitness exercise yoga virus flu
school schools university college academy student students teacher teachers class classroom course courses lesson lessons learn learning education training exam degree campus scholarship library librarian tutorial kids kindergarten adult
history historical museum museums ancient medieval archive archives heritage castle roman empire war wars battle army navy veteran monument archaeology genealogy ancestry family king queen
book books reading reader author authors novel novels fiction poem poems poetry poet literature writer writers writing story stories publisher publishing review reviews comics dictionary encyclopedia grammar language languages translation english french german spanish
art arts artist artists gallery painting drawing sculpture design designer craft crafts pottery exhibition photo photos photography photographer camera lens portrait picture pictures image film films movie movies cinema theatre theater drama actor festival dance ballet opera
music musician song songs lyrics album band guitar piano violin orchestra concert jazz rock classical folk choir instrument instruments sheet studio sound audio
food recipe recipes cooking cook kitchen chef bread baking bake cake soup salad vegetable vegetables fruit cheese wine beer coffee tea restaurant restaurants cafe dinner lunch breakfast vegan vegetarian meat fish chicken pasta pizza chocolate spice
garden gardens gardening gardener plant plants flower flowers tree trees seed seeds soil lawn rose farm farmer farmers farming agriculture crop cattle sheep horse horses dairy tractor harvest village rural
animal animals dog dogs cat cats pet pets bird birds birding wildlife zoo aquarium insect butterfly bee bees veterinary vet whale elephant wolf bear rescue shelter
travel traveler traveller tourism tourist trip trips tour tours holiday holidays vacation hotel hotels hostel flight flights airline airlines airport airways cruise beach island mountain mountains hiking trail trails camping park parks guide guides map maps destination adventure lake river coast forest journey
train trains railway rail station bus transit bridge road roads highway traffic bicycle bike bikes cycling wheel car cars auto motor motorcycle truck engine garage driver driving electric vehicle vehicles boat boats sailing ship ships
sport sports football soccer basketball baseball tennis golf hockey rugby cricket swimming running runner marathon race racing team teams league cup match score scores player players coach club stadium olympic athletics ski skiing snow surf climbing boxing wrestling
game games gaming gamer chess board card cards play playing puzzle arcade console toy toys lego hobby hobbies model collector stamp coin
software code coding coder developer developers programming program programmer computer computers hardware laptop server servers linux kernel windows python java script database data dataset cloud network internet web website webmaster browser open source project docs documentation manual api library release download downloads install update security password login account user users forum wiki bug test testing app apps mobile phone phones tech technology digital robot robots machine intelligence engineering engineer electronics circuit
business company companies industry factory market markets marketing finance financial bank banks banking insurance invest investor investors investment stock stocks trade trader trading economy economics economist accounting accountant credit loan mortgage money cash pension retirement job jobs career careers work worker workers office employment manager management startup small enterprise consulting
shop shops store stores buy order price prices sale sales cart catalog product products clothing clothes shoes dress fashion style jewelry watch watches furniture gift gifts delivery shipping customer discount cheap outlet supermarket grocery
home house houses housing apartment rent rental estate property building builder build construction architect architecture repair repairs tool tools wood woodworking woodworker paint roof floor window door bathroom bedroom interior plumbing heating solar depot
church religion religious bible faith christian catholic buddhist islam jewish temple prayer philosophy ethics community charity volunteer foundation donate help children women men youth girl girls boy boys people friends parents parenting mother father wedding love dating life society culture cultural aid relief humanity peace
weather forecast rain storm temperature water air environment recycling conservation green earth sustainable wind power fire police safety emergency
blog blogs blogger notes diary page pages home about contact search index article articles topic topics question questions answers answer faq archive category tag event events calendar program season member members group groups network directory list lists center centre institute association society union federation council international global european american british national north south east west new old big little great good best top first free easy fast quick simple smart happy lucky hot cool blue red black white green golden silver royal real true super
hub spot zone place point world land ville base box line link links net space room house street corner club king master pro expert direct express central city planet universe now day night year time here near my your our the and for from with this that all one two three four not more get make find go see show look read talk think know want need can let love like live give take keep
nachrichten zeitung stadt schule universitaet bibliothek buch buecher garten kueche rezept rezepte reise reisen wetter gesundheit arzt musik kunst geschichte wissenschaft sport verein haus wohnung arbeit wirtschaft politik kinder familie sprache bahn
actualites journal ville ecole universite bibliotheque livre livres jardin cuisine recette recettes voyage voyages meteo sante medecin musique art histoire science sport maison travail economie politique enfants famille langue gare
noticias periodico ciudad escuela universidad biblioteca libro libros jardin cocina receta recetas viaje viajes tiempo salud medico musica arte historia ciencia deporte casa trabajo economia politica ninos familia idioma tren
"""

#: How many addresses use each word of a topic.
ROUNDS = 12

PREFIXES = ("www.", "www.", "", "", "blog.", "m.", "shop.", "forum.")
ENDINGS = ("com", "com", "org", "net", "info", "co.uk", "de", "fr", "es", "io")
LANGUAGES = ("en", "en", "de", "fr", "es")


def labelled_addresses(topics: str, seed: int = 5) -> list[str]:
    """Addresses, as host and path, that use each word of each topic ``ROUNDS`` times.

    Sites of every kind pair the words of their topic with ordinary ones, so host
    and path each hold a word of the topic and one of any topic to allow.
    """
    draw = random.Random(seed)
    ordinary = ALLOWED_TOPICS.split()
    addresses = []
    for topic in topics.strip().splitlines():
        words = topic.split() * ROUNDS
        draw.shuffle(words)
        for first, second in zip(words[::2], words[1::2]):
            host = f"{draw.choice(PREFIXES)}{first}-{draw.choice(ordinary)}.{draw.choice(ENDINGS)}"
            addresses.append(f"{host}/{draw.choice(LANGUAGES)}/{second}/{draw.choice(ordinary)}")
    return addresses
